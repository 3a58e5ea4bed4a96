"""Ranking that stays distributed when one key holds a large share of rows.

``Window.partitionBy(key)`` sends every row of a key to one task; if one key
holds a third of the data, one task does a third of the work.  The functions
here rank without that bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def row_number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      name: str = "row_number") -> DataFrame:
    """Exact ``row_number()`` within ``keys`` by ``order``, skew-safe.

    1. Range-partition on (keys, order).  Range bounds are sampled over the
       whole sort key, so a hot key is split across many partitions, and each
       partition is sorted locally.
    2. Tag every row with its partition and a position that increases along
       that order; the tagged table is materialized so that positions are
       fixed even if a task is retried.
    3. Per (partition, key): the first position and the row count -- a table
       with at most one row per key per partition.  A running sum over
       partitions gives each piece's offset within its key.
    4. rank = position - first position of the piece + 1 + offset.

    Rows that tie on every sort column get consecutive numbers in an
    unspecified order.  Null keys form their own group, as in a window.
    """
    keys = list(keys)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    tagged = materialize(ranged.select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_pos")), "ranked")
    pieces = (tagged.groupBy("_pid", *keys)
              .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col("_pid").alias("_ppid"), *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
        "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = reduce(lambda a, b: a & b,
                  [tagged[k].eqNullSafe(pieces[f"_k_{i}"]) for i, k in enumerate(keys)],
                  tagged["_pid"] == pieces["_ppid"])
    joined = tagged.join(pieces, cond)
    rank = (F.col("_pos") - F.col("_first") + 1 + F.col("_offset")).cast("int")
    return joined.select(*df.columns, rank.alias(name))


def rank_by_value(df: DataFrame, value: str, name: str = "rank",
                  ascending: bool = True, nulls_first: bool = True) -> DataFrame:
    """Global ``rank()`` by one column whose distinct values are few.

    Counts rows per distinct value (map-side combined), ranks the distinct
    values with a running sum -- a table of one row per value -- and joins the
    ranks back.  Ties share a rank and leave gaps, as ``rank()`` does.  Use it
    where the value domain is bounded, such as a percentage with one decimal
    (at most 1,002 values with null), so the single-partition window is bounded too.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    v = F.col(value)
    if ascending:
        ordering = v.asc_nulls_first() if nulls_first else v.asc_nulls_last()
    else:
        ordering = v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    w = Window.orderBy(ordering).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(F.col(value).alias("_v"),
                          (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    return (df.join(ranks, df[value].eqNullSafe(ranks["_v"]))
            .drop("_v"))


def running_total(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Add each row's number in ``order`` (``row``), the sum of ``value`` over all rows before it
    (``before``) and over all rows (``total``).

    Rows are split into ranges, each added up in a task of its own; only the ranges' sums,
    one row each, meet in one place.  ``order`` must leave no ties."""
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "running-total")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("total"))
    own = Window.partitionBy("_range").orderBy(*order)
    return (ranges.withColumns({"row": F.row_number().over(own),
                                "before": F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, -1))})
            .join(sums, "_range")
            .select(*df.columns, (F.col("row") + F.col("_rows_before")).alias("row"),
                    (F.coalesce("before", F.lit(0)) + F.col("_sum_before")).alias("before"), "total"))
