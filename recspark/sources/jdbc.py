"""The serving database: read the recommendation table, and publish lists to it.

Reads are split into date ranges so each task pulls one slice; the ranges
cover every value (open-ended first and last ranges, plus null dates) and
never overlap, so no row is lost at a boundary or read twice.

Publishing is an upsert on the slot key. Spark's JDBC writer has no upsert
and commits per partition, so the batch is first written to a staging table
(in parallel), then one ``MERGE`` statement moves it into the target inside
the database: both models of the batch commit together or not at all.
Duplicate slots are rejected before anything is written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.merge import DUPLICATE_SLOT_MESSAGE, duplicate_slots
from recspark.schemas import SLOT_KEY, STORE_COLUMNS

# Column types for tables Spark creates, so strings keep their full length.
STRING_COLUMN_TYPES = "advertiser_id VARCHAR(4000), model VARCHAR(64), product_id VARCHAR(4000)"


def quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def date_range_predicates(first: dt.date, last: dt.date, parts: int, column: str = "date") -> list[str]:
    """WHERE clauses splitting a date column into ``parts`` slices that cover every row.

    The first slice has no lower bound and the last no upper bound, and one
    more clause takes null dates.
    """
    col = quote(column)
    span = (last - first).days + 1
    parts = max(1, min(parts, span))
    cuts = [first + dt.timedelta(days=(span * i) // parts) for i in range(1, parts)]
    clauses = []
    lower = None
    for cut in cuts + [None]:
        terms = []
        if lower is not None:
            terms.append(f"{col} >= DATE('{lower.isoformat()}')")
        if cut is not None:
            terms.append(f"{col} < DATE('{cut.isoformat()}')")
        clauses.append(" AND ".join(terms) if terms else "1 = 1")
        lower = cut
    clauses.append(f"{col} IS NULL")
    return clauses


def read_recommendations(
    spark: SparkSession, url: str, table: str, properties: dict | None = None, parts: int = 8
) -> DataFrame:
    """Every row of the database table, read in date slices."""
    properties = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, **properties)
        .option("query", f"SELECT MIN({quote('date')}) AS lo, MAX({quote('date')}) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None:
        predicates = ["1 = 1"]
    else:
        predicates = date_range_predicates(_as_date(lo), _as_date(hi), parts)
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return df.select(
        F.col("advertiser_id").cast("string"),
        F.col("model").cast("string"),
        F.col("product_id").cast("string"),
        F.col("rank").cast("int"),
        F.col("date").cast("date"),
    )


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def merge_statement(target: str, staging: str) -> str:
    """The upsert from a staging table into the target, on the slot key."""
    on = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in SLOT_KEY)
    cols = ", ".join(quote(c) for c in STORE_COLUMNS)
    values = ", ".join(f"s.{quote(c)}" for c in STORE_COLUMNS)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {quote('product_id')} = s.{quote('product_id')} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
    )


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run statements in one transaction on a connection from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def publish_recommendations(
    spark: SparkSession, batch: DataFrame, url: str, table: str, properties: dict | None = None
) -> None:
    """Upsert a batch of slots into the database table, atomically.

    The batch should be materialized (e.g. read from stage files), as it is
    scanned twice: once for the duplicate check and once for the staging
    write.
    """
    properties = dict(properties or {})
    if not duplicate_slots(batch).isEmpty():
        raise ValueError(DUPLICATE_SLOT_MESSAGE)
    staging = f"{table}_staging_{uuid.uuid4().hex[:10]}"
    (
        batch.select(*STORE_COLUMNS)
        .write.mode("overwrite")
        .option("createTableColumnTypes", STRING_COLUMN_TYPES)
        .jdbc(url, staging, properties=properties)
    )
    try:
        _execute(spark, url, properties, [merge_statement(table, staging)])
    finally:
        _execute(spark, url, properties, [f"DROP TABLE {staging}"])


__all__ = [
    "date_range_predicates",
    "merge_statement",
    "publish_recommendations",
    "read_recommendations",
]
