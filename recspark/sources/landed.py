"""Raw logs landed as CSV files, one folder per log day.

Layout under a landing root::

    raw/ads_views/date=YYYY-MM-DD/<any name>.csv
    raw/product_views/date=YYYY-MM-DD/<any name>.csv

Every file has a header line. Headers may list the columns in another order
or leave some out, and Spark's CSV reader binds a declared schema by
position. The reader therefore groups the files by header (the landing
manifest records each file's header) and reads each group with a schema in
that group's order; then it selects the declared columns by name, with null
for any a header lacks. The folder, not the in-file ``date``, says which day
a row belongs to; ``file_path`` is reported relative to the landing root,
as the manifest lists it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from recspark.functions import folder_day, serving_day
from recspark.schemas import LOG_COLUMNS, LOG_SCHEMAS, LOGS
from recspark.session import path_exists, qualified

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
#: An empty field is null and an empty quoted one is empty text. The reader puts
#: its null value in place of the former, so that has to be text that no field holds.
#: Quoted fields may hold line breaks, so a file is read whole, by one task: a busy
#: day should land as several files.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\x00", "multiLine": "true"}
#: Files that this library writes end their lines in one way and are kept small
#: enough to be read side by side.
OWN_OPTIONS = READ_OPTIONS | {"lineSep": "\n"}
OWN_FILE_ROWS = 500_000
#: Rows that are packed together before they move to the task that writes their day.
PACKED_ROWS = 200_000


class MissingLogFolderError(RuntimeError):
    """A log day the job needs has no landed file for one of the logs."""

    def __init__(self, missing: Sequence[tuple[str, dt.date]]):
        self.missing = list(missing)
        text = ", ".join(f"{log} {day.isoformat()}" for log, day in self.missing)
        super().__init__(f"no landed files for: {text}")


def log_folder(root: str, log: str, day: dt.date | None = None) -> str:
    base = f"{root.rstrip('/')}/raw/{log}"
    return base if day is None else f"{base}/date={day.isoformat()}"


def _check_log(log: str) -> None:
    if log not in LOGS:
        raise ValueError(f"unknown log {log!r}; expected one of {LOGS}")


def landed_days(manifest: DataFrame, log_days: Iterable[dt.date]) -> dict[dt.date, set[str]]:
    """For each requested log day, which logs have at least one landed file."""
    days = sorted(set(log_days))
    found: dict[dt.date, set[str]] = {d: set() for d in days}
    if not days:
        return found
    rows = (
        manifest.where(F.col("folder_date").isin(days))
        .select("folder_date", "log")
        .distinct()
        .collect()
    )
    for row in rows:
        found[row["folder_date"]].add(row["log"])
    return found


def require_days(manifest: DataFrame, log_days: Iterable[dt.date], logs: Sequence[str] = LOGS) -> None:
    """Raise :class:`MissingLogFolderError` unless every log has files for every day."""
    found = landed_days(manifest, log_days)
    missing = [(log, day) for day, have in sorted(found.items()) for log in logs if log not in have]
    if missing:
        raise MissingLogFolderError(missing)


def _unique_names(names: Sequence[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for name in names:
        n = seen.get(name, 0)
        seen[name] = n + 1
        out.append(name if n == 0 else f"{name}__{n}")
    return out


def relative_path(full_path: Column, root_uri: str) -> Column:
    """A path below the root as the manifest lists it; others stay whole."""
    root = f"{root_uri}/"
    return F.when(full_path.startswith(root), F.substring(full_path, len(root) + 1, 2**31 - 1)).otherwise(full_path)


def _relative_path(root_uri: str) -> Column:
    return relative_path(F.col("_metadata.file_path"), root_uri)


def _bind_by_name(raw: DataFrame, header: Sequence[str], log: str, root_uri: str) -> DataFrame:
    """Declared columns of ``log`` from a frame read with ``header``'s order."""
    present = set(header)
    cols = []
    for name in LOG_COLUMNS[log]:
        value = F.col(f"`{name}`") if name in present else F.lit(None).cast("string")
        if name == "date":
            value = F.try_to_date(value, "yyyy-MM-dd")
        cols.append(value.alias(name))
    cols.append(_relative_path(root_uri).alias("file_path"))
    cols.append(F.col("_metadata.file_modification_time").alias("file_time"))
    return raw.select(*cols)


def _read_group(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str], log: str, root_uri: str
) -> DataFrame:
    schema = StructType([StructField(n, StringType()) for n in _unique_names(header)])
    reader = spark.read.schema(schema).options(**READ_OPTIONS).option("enforceSchema", "true")
    return _bind_by_name(reader.csv(list(paths)), header, log, root_uri)


def read_headers(spark: SparkSession, root_uri: str, files: Sequence[str]) -> dict[str, str]:
    """The first line of each of the files (paths relative to the root) that has one."""
    if not files:
        return {}
    lines = spark.read.text([f"{root_uri}/{path}" for path in files]).where(F.col("_metadata.file_block_start") == 0)
    lines = lines.select("value", _relative_path(root_uri).alias("file_path"), F.monotonically_increasing_id().alias("line"))
    return {row.file_path: row.header for row in lines.groupBy("file_path").agg(F.min_by("value", "line").alias("header")).collect()}


def with_headers(manifest: DataFrame, root: str) -> DataFrame:
    """The manifest with the first line of each file that it lists without a header and that has landed."""
    spark, root_uri = manifest.sparkSession, qualified(manifest.sparkSession, root)
    unlisted = [row.file_path for row in manifest.where("header is null").select("file_path").collect()]
    found = read_headers(spark, root_uri, [path for path in unlisted if path_exists(spark, f"{root_uri}/{path}")])
    if not found:
        return manifest
    lines = F.broadcast(spark.createDataFrame(list(found.items()), "file_path string, _line string"))
    return manifest.join(lines, "file_path", "left").withColumn("header", F.coalesce("header", "_line")).select(manifest.columns)


def without_quarantined(manifest: DataFrame, quarantine: str) -> DataFrame:
    """The manifest without the files that a quarantine list, written as Parquet to the given folder, names."""
    return manifest.join(manifest.sparkSession.read.parquet(quarantine).select("file_path"), "file_path", "left_anti").select(manifest.columns)


def _empty_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMAS[log])


def read_landed_files(
    spark: SparkSession,
    root: str,
    manifest: DataFrame,
    log: str,
    log_days: Iterable[dt.date] | None = None,
    require: bool = True,
) -> DataFrame:
    """Rows of the files the manifest lists for one log (optionally some days).

    ``manifest`` has ``file_path`` (relative to ``root``), ``log``,
    ``folder_date`` and ``header``. Only the file list -- one entry per file,
    never data rows -- reaches the driver, as with any file source. With
    ``require`` a day without files raises before anything is read.
    """
    _check_log(log)
    files = manifest.where(F.col("log") == log)
    if log_days is not None:
        days = sorted(set(log_days))
        if require:
            require_days(manifest, days, logs=(log,))
        files = files.where(F.col("folder_date").isin(days))
    listed = [(r["file_path"], r["header"]) for r in files.select("file_path", "header").collect()]
    return read_files(spark, root, log, listed)


def read_files(
    spark: SparkSession, root: str, log: str, files: Sequence[tuple[str, str | None]]
) -> DataFrame:
    """Rows of the given ``(relative path, header)`` files of one log.

    Files are grouped by header and each group is read with a schema in that
    header's order. Where the header is null, the file's own first line is taken.
    """
    _check_log(log)
    root_uri = qualified(spark, root)
    groups: dict[str, list[str]] = {}
    for path, header in _with_header(spark, root_uri, log, files):
        groups.setdefault(header, []).append(f"{root_uri}/{path}")
    parts = [_read_group(spark, paths, header.split(","), log, root_uri) for header, paths in sorted(groups.items())]
    return reduce(DataFrame.unionByName, parts) if parts else _empty_log(spark, log)


def _with_header(
    spark: SparkSession, root_uri: str, log: str, files: Sequence[tuple[str, str | None]]
) -> list[tuple[str, str]]:
    unlisted = read_headers(spark, root_uri, [path for path, header in files if not header])
    return [(path, header or unlisted.get(path) or ",".join(LOG_COLUMNS[log])) for path, header in files]


def read_serving_rows(
    spark: SparkSession, root: str, log: str, files: Sequence[tuple[str, str | None]]
) -> DataFrame:
    """Like :func:`read_files`, for files in day folders, with their serving day as ``date`` in place of path and time.

    The folder's day is read as a partition column, once for each file. Taking it
    from the path of every row costs as much as parsing the row.
    """
    _check_log(log)
    root_uri = qualified(spark, root)
    groups: dict[tuple[str, str], list[str]] = {}
    for path, header in _with_header(spark, root_uri, log, files):
        folder = f"{root_uri}/{path}".rsplit("/date=", 1)[0]
        groups.setdefault((folder, header), []).append(f"{root_uri}/{path}")
    parts = []
    for (folder, header), paths in sorted(groups.items()):
        # The in-file date gets another name, since the folder's has this one.
        fields = [StructField(name, StringType()) for name in _unique_names(["date", *header.split(",")])[1:]]
        schema = StructType([*fields, StructField("date", DateType())])
        rows = spark.read.schema(schema).options(**READ_OPTIONS, basePath=folder).csv(paths)
        ids = [(F.col(f"`{c}`") if c in schema.names else F.lit(None).cast("string")).alias(c) for c in LOG_COLUMNS[log] if c != "date"]
        parts.append(rows.select(*ids, serving_day("date").alias("date")))
    return reduce(DataFrame.unionByName, parts) if parts else _empty_log(spark, log).drop("file_path", "file_time")


def read_log_folders(
    spark: SparkSession,
    root: str,
    log: str,
    log_days: Iterable[dt.date] | None = None,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of whole day folders whose files all share one header.

    For folders written by :func:`land_logs` (or any writer with a fixed
    header) no manifest is needed: name the days, or omit them to read the
    whole log. A named day without a folder raises.
    """
    _check_log(log)
    header = list(header or LOG_COLUMNS[log])
    root_uri = qualified(spark, root)
    if log_days is None:
        paths = [log_folder(root_uri, log)]
    else:
        paths = [log_folder(root_uri, log, d) for d in sorted(set(log_days))]
        if not paths:
            return _empty_log(spark, log)
    schema = StructType([StructField(n, StringType()) for n in _unique_names(header)])
    reader = (
        spark.read.schema(schema)
        .options(**OWN_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    return _bind_by_name(reader.csv(paths), header, log, root_uri)


def _pack_days(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed pieces of rows, each of one ``date``."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        days, pieces = pc.unique(table["date"]), []
        for day in days:
            of_day = pc.equal(table["date"], day) if day.is_valid else pc.is_null(table["date"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(table.filter(of_day).combine_chunks())
            pieces.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([days, pa.array(pieces, pa.binary())], names=["date", "piece"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PACKED_ROWS:
            yield packed(held)
            held = []
    if any(map(len, held)):
        yield packed(held)


def _unpack_days(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in batch["piece"]:
            yield from pa.ipc.open_stream(piece.as_buffer())


def _gather_days(rows: DataFrame) -> DataFrame:
    """The same rows with each ``date`` in few tasks; they move as compressed columns, a part of their size as rows."""
    pieces = rows.mapInArrow(_pack_days, "date date, piece binary").hint("rebalance", "date")
    return pieces.mapInArrow(_unpack_days, rows.schema)


def land_logs(rows: DataFrame, root: str, log: str) -> list[str]:
    """Write log rows as header CSV files under ``raw/<log>/date=<log day>/``.

    The log day of a row is the ``date=`` folder of its ``file_path``. Only
    the days present in ``rows`` are replaced; other day folders stay as they
    were. Values are written as text without trimming, so ``'007'``, ``'NA'``,
    trailing spaces, line breaks and long ids survive; null is an empty field,
    empty text an empty quoted one. A day's rows are gathered before the write,
    so that a small day is one file and a large one is split. Returns the header written.
    """
    _check_log(log)
    columns = [c for c in LOG_COLUMNS[log] if c != "date"]
    out = rows.select(*columns, folder_day("file_path").alias("date"))
    (
        _gather_days(out)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", OWN_FILE_ROWS)
        .partitionBy("date")
        .csv(log_folder(root, log))
    )
    return columns
