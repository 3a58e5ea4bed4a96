"""Join events with the version of a record that was valid on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_valid_version(events: DataFrame, versions: DataFrame, key: str, day: str, valid_from: str) -> DataFrame:
    """Each event with the columns of the latest version up to its ``day``, or the
    earliest one if all are later; nulls without any version.

    ``versions`` has one row per ``key`` and ``valid_from``.  A version reaches up to the
    next one.  Both sides meet by key and calendar year, so a key with very many events or
    versions is spread over years, and no event is compared with versions far from it.
    Events without a key or day have no version."""
    span = events.agg(F.year(F.min(day)).alias("first"), F.year(F.max(day)).alias("last")).first()
    if span["first"] is None:
        span = {"first": 0, "last": 0}
    by_date = Window.partitionBy(key).orderBy(valid_from)
    starts = F.when(F.row_number().over(by_date) > 1, F.col(valid_from))
    bounded = versions.withColumns({"_from": starts, "_until": F.lead(valid_from).over(by_date)})
    year = lambda column, missing: F.greatest(F.least(F.coalesce(F.year(column), F.lit(missing)), F.lit(span["last"])), F.lit(span["first"]))
    pieces = (bounded.withColumn("_year", F.explode(F.sequence(year("_from", span["first"]), year("_until", span["last"]))))
              .withColumnRenamed(key, "_key").drop(valid_from))
    at = F.col(day)
    return events.join(pieces, (F.col(key) == F.col("_key")) & (F.year(at) == F.col("_year"))
                       & (F.col("_from").isNull() | (at >= F.col("_from"))) & (F.col("_until").isNull() | (at < F.col("_until"))),
                       "left").drop("_key", "_year", "_from", "_until")
