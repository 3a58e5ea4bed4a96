"""Keyed upsert and type 2 history of material records.

Both reduce each material first to one row per (material, change date) with
a ``max_by`` aggregate, which combines map-side: a material with very many
rows costs no more than others.  Dates span a bounded calendar, so the
per-material windows afterwards see at most one row per distinct date.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import OPEN_END

UPSERT_COLUMNS = ["mat_id", "last_changed_date", "description", "status", "uom", "std_cost",
                  "record_hash"]
HISTORY_ATTRIBUTES = ["description", "lifecycle_status", "uom", "standard_cost_usd"]


def latest_versions(standardized: DataFrame, key: str = "mat_id",
                    changed: str = "last_changed_date", tie_break: str = "record_hash") -> DataFrame:
    """One row per key: the row with the latest change date; among rows of
    that date, the one with the greatest ``tie_break`` (deterministic)."""
    cols = [c for c in standardized.columns if c != key]
    rank_key = F.struct(F.col(changed), F.col(tie_break))
    picked = (standardized.groupBy(key)
              .agg(F.max_by(F.struct(*cols), rank_key).alias("_row")))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in cols])


def versions_as_of(materials: DataFrame, day: _dt.date, key: str = "material_id",
                   changed: str = "last_changed_date", created: str = "created_date") -> DataFrame:
    """The rows of each material that existed on ``day``: those of its latest
    change up to then, or else of its earliest known one."""
    existed = materials.filter(F.col(created) <= F.lit(day))
    chosen = existed.groupBy(F.col(key).alias("_key")).agg(F.coalesce(
        F.max(F.when(F.col(changed) <= F.lit(day), F.col(changed))), F.min(changed)).alias("_changed"))
    return existed.join(chosen, (F.col(key) == F.col("_key")) & F.col(changed).eqNullSafe(F.col("_changed")),
                        "left_semi")


def newer_rows(current: DataFrame, extract: DataFrame, key: str = "mat_id",
               changed: str = "last_changed_date", tie_break: str = "record_hash") -> DataFrame:
    """Rows of ``extract`` that :func:`merge_latest` would insert or put in place of a current one."""
    have = current.select(F.col(key).alias("_key"), F.struct(changed, tie_break).alias("_have"))
    found = latest_versions(extract, key, changed, tie_break).join(have, F.col(key) == F.col("_key"), "left")
    newer = (F.struct(changed, tie_break) > F.col("_have")) & ~F.col(tie_break).eqNullSafe(F.col(f"_have.{tie_break}"))
    return found.filter(F.col("_key").isNull() | newer).drop("_key", "_have")


def merge_latest(current: DataFrame | None, extract: DataFrame, key: str = "mat_id",
                 changed: str = "last_changed_date", tie_break: str = "record_hash") -> DataFrame:
    """Merge an extract into a curated table keyed by ``key``.

    New keys are inserted.  An existing row is replaced only by a row that is
    later by (change date, ``tie_break``) and whose fingerprint differs, so a
    material whose ``record_hash`` is unchanged keeps its earlier row
    (``load_ts`` included), and merging the same extract again -- or any
    extract of rows already merged -- changes nothing.
    """
    incoming = latest_versions(extract, key, changed, tie_break)
    if current is None:
        return incoming
    cols = current.columns
    old = current.select(*[F.col(c).alias(f"_o_{c}") for c in cols])
    new = incoming.select(*[F.col(c).alias(f"_n_{c}") for c in cols])
    both = old.join(new, old[f"_o_{key}"] == new[f"_n_{key}"], "full")
    newer = (F.struct(F.col(f"_n_{changed}"), F.col(f"_n_{tie_break}"))
             > F.struct(F.col(f"_o_{changed}"), F.col(f"_o_{tie_break}")))
    take_new = (F.col(f"_o_{key}").isNull()
                | (F.col(f"_n_{key}").isNotNull() & newer
                   & ~F.col(f"_n_{tie_break}").eqNullSafe(F.col(f"_o_{tie_break}"))))
    return both.select(*[F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c)
                         for c in cols])


def scd2_history(materials: DataFrame, key: str = "material_id",
                 changed: str = "last_changed_date",
                 attributes: list[str] | None = None) -> DataFrame:
    """Type 2 history: one row per version with its effective range.

    Versions are a material's rows with distinct change dates (one row kept
    per date).  A version equal to the previous one in every attribute (nulls
    equal) is merged into it.  ``effective_to`` is the day before the next
    version, or 9999-12-31 for the current one.
    """
    attributes = attributes or HISTORY_ATTRIBUTES
    tie = F.sha2(F.to_json(F.struct(*[F.col(a) for a in attributes])), 256)
    per_date = (materials.groupBy(key, changed)
                .agg(F.max_by(F.struct(*[F.col(a) for a in attributes]), tie).alias("_v"))
                .select(key, changed, *[F.col("_v")[a].alias(a) for a in attributes]))
    w = Window.partitionBy(key).orderBy(changed)
    same_as_prev = reduce(lambda a, b: a & b,
                          [F.col(a).eqNullSafe(F.lag(a).over(w)) for a in attributes])
    starts = (per_date.withColumn("_keep", F.lag(changed).over(w).isNull() | ~same_as_prev)
              .filter("_keep").drop("_keep"))
    nxt = F.lead(changed).over(w)
    return starts.select(
        key, F.col(changed).alias("effective_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)).alias("effective_to"),
        nxt.isNull().alias("is_current"), *attributes)


def history_as_of(history: DataFrame, day: _dt.date) -> DataFrame:
    """The version of each material in effect on ``day``."""
    return history.filter((F.col("effective_from") <= F.lit(day))
                          & (F.col("effective_to") >= F.lit(day)))
