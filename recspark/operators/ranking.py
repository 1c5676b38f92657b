"""Ranking within a group and in one global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Number rows 1..n inside each group; ties get distinct numbers.

    The order must be total (end it with a unique key) so the numbering is
    the same on every run and at every partition count.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(window).cast("int"))


def top_n(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in the given order.

    ``row_number() <= n`` is planned as a ``WindowGroupLimit`` on both sides of
    the shuffle, so each map task forwards at most ``n`` rows per group: a
    huge group costs no more shuffle than a small one.
    """
    if n < 1:
        raise ValueError(f"list length must be at least 1, got {n}")
    return rank_within(df, partition_by, order_by, name).where(F.col(name) <= n)


def _sorted_and_numbered(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order_by``, with ``_part`` and ``_index``.

    ``_index`` is a row's place inside its partition. The result is
    checkpointed (written under the session's checkpoint directory) because
    a range exchange samples its input, and two evaluations could draw
    different partition bounds; every later step reads this one copy.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    # monotonically_increasing_id puts the partition id in the upper 31 bits and
    # the row's index within its partition in the lower 33.
    numbered = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_index", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    return numbered.checkpoint(eager=True)


def global_position(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..N in one total order, spread over all tasks.

    Rows are range-partitioned on the order, so partition k holds a
    contiguous slice of it; a row's position is the number of rows in earlier
    partitions plus its index in its own. The partition sizes (one row per
    partition) are broadcast. ``order_by`` must be a total order.
    """
    numbered = _sorted_and_numbered(df, order_by)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition of the sort: bounded by the partition count.
    placed = numbered.join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, F.col("_offset") + F.col("_index") + F.lit(1)).drop("_part", "_index", "_offset")


def rank_in_groups(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Number rows 1..n inside each group, without sending a whole group to one task.

    The same numbering as :func:`rank_within`, for rankings with no cut, where
    one group (a very busy advertiser) can be large. Rows are sorted globally
    by group, then order; a group may span several partitions, so its rows
    are numbered by the group's rows in earlier partitions (a running sum over
    at most one row per partition it spans) plus their index among the
    group's rows in their own partition.
    """
    keys = list(partition_by)
    numbered = _sorted_and_numbered(df, [F.col(k).asc() for k in keys] + list(order_by))
    pieces = numbered.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_index").alias("_first")
    )
    starts = pieces.select(
        "_part",
        *keys,
        "_first",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    placed = numbered.join(starts, ["_part", *keys])
    value = F.col("_before") + F.col("_index") - F.col("_first") + F.lit(1)
    return placed.withColumn(name, value.cast("int")).drop("_part", "_index", "_first", "_before")


def false_alarm_shares(rows: DataFrame, p_value: str, name: str = "q_value") -> DataFrame:
    """For each distinct p-value, the share of false alarms if all rows up to it were taken as findings.

    That is the least of ``p * rows / (rows with a p-value up to p)`` over this
    and all larger p-values (Benjamini and Hochberg). Counts up to a value and
    minima from it on run across partitions of one global sort: each partition
    works on its own values and gets one number about all others.
    """
    n = rows.count()
    counts = rows.groupBy(p_value).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = _sorted_and_numbered(counts, [F.asc(p_value)])
    own = Window.partitionBy("_part").orderBy("_index")
    parts = Window.orderBy("_part")

    sizes = ordered.groupBy("_part").agg(F.sum("_rows").alias("_size"))
    before = F.coalesce(F.sum("_size").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ordered.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
    up_to = F.col("_before") + F.sum("_rows").over(own.rowsBetween(Window.unboundedPreceding, 0))
    shares = placed.withColumn("_share", F.col(p_value) * n / up_to)

    least = shares.groupBy("_part").agg(F.min("_share").alias("_least"))
    later = F.min("_least").over(parts.rowsBetween(1, Window.unboundedFollowing))
    shares = shares.join(F.broadcast(least.select("_part", later.alias("_later"))), "_part")
    from_here = F.min("_share").over(own.rowsBetween(0, Window.unboundedFollowing))
    return shares.select(p_value, F.least(from_here, "_later").alias(name))
