"""Days on which an advertiser's share of all traffic changed for good."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions import folder_day
from recspark.operators.active import active_advertisers, keep_active
from recspark.schemas import ADS_VIEWS, PRODUCT_VIEWS

#: Splits whose values differ by less than this share of the value count as equally good.
EQUAL = 1e-12


def split_days(events: np.ndarray, totals: np.ndarray, penalty: float) -> list[int]:
    """First days of the periods that explain the events best.

    A period's worth is twice its log-likelihood under one common share, less a
    penalty. Of equally good splits, the one with the fewest periods counts,
    then the one with the earliest first days.
    """
    n = len(events)
    own, whole = np.concatenate([[0], np.cumsum(events)]), np.concatenate([[0], np.cumsum(totals)])
    worth, periods, after = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for first in range(n - 1, -1, -1):
        inside = (own[first + 1 :] - own[first]).astype(float)
        share = inside / (whole[first + 1 :] - whole[first])
        values = 2 * inside * np.log(np.where(inside > 0, share, 1)) - penalty + worth[first + 1 :]
        best = values.max()
        ties = np.flatnonzero(values >= best - EQUAL * max(1, abs(best)))
        chosen = ties[np.argmin(periods[first + 1 + ties])]
        worth[first], periods[first], after[first] = values[chosen], periods[first + 1 + chosen] + 1, first + 1 + chosen
    starts = [0] if n else []
    while starts and after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def _split(batches: Iterator[pa.RecordBatch], penalty: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            days, totals = [day["day"] for day in row["days"]], np.array([day["total"] for day in row["days"]])
            own = {entry["day"]: entry["events"] for entry in row["own"] or ()}
            events = np.array([own.get(day, 0) for day in days])
            starts, before = split_days(events, totals, penalty), None
            for first, end in zip(starts, [*starts[1:], len(days)]):
                n = int(events[first:end].sum())
                share = n / int(totals[first:end].sum())
                rows.append((row["log"], row["advertiser_id"], days[first], days[end - 1], n, share, share / before if before else None))
                before = share
        kinds = [pa.string(), pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64()]
        names = ["log", "advertiser_id", "start_date", "end_date", "events", "share", "change"]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def traffic_breaks(ads: DataFrame, views: DataFrame, advertisers: DataFrame, penalty: float = 12.0) -> DataFrame:
    """Periods of steady share in each log, per active advertiser; a new period starts where traffic broke.

    Shares, not counts, so that busy and quiet days of all advertisers together
    make no break. ``change`` compares a period's share with the one before. A
    higher ``penalty`` finds fewer breaks. Days without any events are left out.
    """
    logs = ads.select(F.lit(ADS_VIEWS).alias("log"), "advertiser_id", "file_path")
    logs = logs.unionByName(views.select(F.lit(PRODUCT_VIEWS).alias("log"), "advertiser_id", "file_path"))
    rows = keep_active(logs, advertisers).withColumn("day", folder_day("file_path")).where("day is not null")
    counts = rows.groupBy("log", "advertiser_id", "day").agg(F.count(F.lit(1)).alias("events")).checkpoint()
    totals = counts.groupBy("log", "day").agg(F.sum("events").alias("total"))
    # The calendar with its totals: one row for each log.
    days = totals.groupBy("log").agg(F.sort_array(F.collect_list(F.struct("day", "total"))).alias("days"))
    own = counts.groupBy("log", "advertiser_id").agg(F.collect_list(F.struct("day", "events")).alias("own"))
    every = active_advertisers(advertisers).withColumn("log", F.explode(F.array(F.lit(ADS_VIEWS), F.lit(PRODUCT_VIEWS))))
    whole = every.join(own, ["log", "advertiser_id"], "left").join(F.broadcast(days), "log").select("log", "advertiser_id", "own", "days")
    return whole.mapInArrow(
        partial(_split, penalty=penalty),
        "log string, advertiser_id string, start_date date, end_date date, events long, share double, change double",
    )
