"""Inventory aging: the aging mart, bucket summary, excess stock, age
quantiles per plant and obsolete-stock exposure."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PROBLEM_STATUSES, aging_bucket, days_between
from .purchasing import latest_values

EXCESS_DAYS = 365
IDLE_DAYS = 180
IDLE_VALUE = 5000

INVENTORY_COLUMNS = ["material_id", "plant", "storage_location", "qty_on_hand", "qty_available",
                     "qty_blocked", "qty_qc_hold", "unit_value_usd", "total_value_usd",
                     "last_movement_date", "snapshot_date"]


def aging_mart(inventory: DataFrame, scored_materials: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each stock row with days since movement, aging bucket, risk flags and
    the material's description, status, type label and completeness score.

    ``scored_materials`` are standardized material rows with
    ``completeness_score`` (see :func:`mdengine.operators.curation.score_standardized`);
    each stock row pairs with every row of its material, and unmatched stock
    stays once with null attributes.  Null quantity and value read 0.
    Negative ages (movements after ``as_of``) fall in the first bucket; a
    null age falls in the last bucket with both flags false.
    """
    mats = scored_materials.select(F.col("mat_id"), "description", "status", "mat_type_label",
                                   "completeness_score")
    days = days_between("last_movement_date", as_of)
    value = F.coalesce(F.col("total_value_usd"), F.lit(0).cast("decimal(18,2)"))
    stock = inventory.select(
        *[F.coalesce(F.col("qty_on_hand"), F.lit(0).cast("decimal(13,2)")).alias(c)
          if c == "qty_on_hand" else value.alias(c) if c == "total_value_usd" else F.col(c)
          for c in INVENTORY_COLUMNS],
        days.alias("days_since_movement"))
    joined = stock.join(mats, stock["material_id"] == mats["mat_id"], "left")
    d = F.col("days_since_movement")
    return joined.select(
        *INVENTORY_COLUMNS, "days_since_movement",
        aging_bucket(d).alias("aging_bucket"),
        "mat_id", "description", "status", "mat_type_label", "completeness_score",
        F.coalesce(d > EXCESS_DAYS, F.lit(False)).alias("excess_risk_flag"),
        F.coalesce((d > IDLE_DAYS) & (F.col("total_value_usd") > IDLE_VALUE), F.lit(False))
        .alias("high_value_no_move"))


def revalue_stock(inventory: DataFrame, materials: DataFrame, as_of: _dt.date) -> DataFrame:
    """Stock value at standard cost, beside the carried and the recorded value.

    Per plant, lifecycle status and aging bucket.  Every stock row counts once,
    as a material's latest version alone gives its status and cost; nulls count
    as 0.  ``unpriced_rows`` are stock rows without a standard cost.
    """
    latest = latest_values(materials, "lifecycle_status", "standard_cost_usd")
    value = lambda price: F.coalesce(F.round(F.col("qty_on_hand") * F.col(price), 2), F.lit(0))
    total = lambda column, kind, name: F.sum(column).cast(kind).alias(name)
    return (inventory.join(latest, "material_id", "left")
            .withColumn("aging_bucket", aging_bucket(days_between("last_movement_date", as_of)))
            .groupBy("plant", "lifecycle_status", "aging_bucket").agg(
                F.count(F.lit(1)).alias("stock_rows"),
                total(F.coalesce("total_value_usd", F.lit(0)), "decimal(28,2)", "recorded_value_usd"),
                total(value("unit_value_usd"), "decimal(38,2)", "carried_value_usd"),
                total(value("standard_cost_usd"), "decimal(38,2)", "standard_value_usd"),
                F.count_if(F.col("standard_cost_usd").isNull()).alias("unpriced_rows")))


def aging_summary(mart: DataFrame) -> DataFrame:
    """Per bucket that occurs: stock rows with a material id and their value."""
    return mart.groupBy("aging_bucket").agg(
        F.count("material_id").alias("record_count"),
        F.coalesce(F.sum("total_value_usd"), F.lit(0)).cast("decimal(28,2)").alias("total_value"))


def excess_report(mart: DataFrame) -> DataFrame:
    """Mart rows flagged as excess (no movement over a year) or as high value
    idle over half a year."""
    return (mart.filter(F.col("excess_risk_flag") | F.col("high_value_no_move"))
            .select("material_id", "plant", "storage_location", "total_value_usd",
                    "days_since_movement", "aging_bucket", "status", "excess_risk_flag",
                    "high_value_no_move"))


def age_quantiles(inventory: DataFrame, as_of: _dt.date, accuracy: int = 10_000) -> DataFrame:
    """Per plant: rows with a known age, and approximate median and 90th
    percentile of age.  The quantile sketch has a fixed size per plant and
    merges map-side; its rank error is at most 1/``accuracy`` of the rows."""
    aged = (inventory.select("plant", days_between("last_movement_date", as_of).alias("age"))
            .filter(F.col("age").isNotNull() & F.col("plant").isNotNull()))
    return aged.groupBy("plant").agg(
        F.count(F.lit(1)).alias("rows_aged"),
        F.percentile_approx("age", 0.5, accuracy).cast("double").alias("p50_age_days"),
        F.percentile_approx("age", 0.9, accuracy).cast("double").alias("p90_age_days"))


def obsolete_exposure(inventory: DataFrame, materials: DataFrame,
                      statuses=PROBLEM_STATUSES) -> DataFrame:
    """Stock value per plant and status tied up in materials that are
    obsolete, blocked or discontinued.  Stock is summed per (material, plant)
    first, so only one row per pair meets the master."""
    stock = (inventory.groupBy("material_id", "plant").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("total_value_usd"), F.lit(0)).alias("_value")))
    bad = (materials.filter(F.col("lifecycle_status").isin(list(statuses)))
           .select("material_id", "lifecycle_status"))
    return (stock.join(bad, "material_id")
            .groupBy("plant", "lifecycle_status")
            .agg(F.sum("_rows").cast("long").alias("stock_rows"),
                 F.sum("_value").cast("decimal(28,2)").alias("exposed_value_usd")))


# Reference SQL (DuckDB dialect) over views named after the raw tables.
AGING_MART_SQL = """
WITH m AS (
  SELECT material_id AS mat_id, description, lifecycle_status AS status,
         CASE material_type WHEN 'ROH' THEN 'Raw Material' WHEN 'HALB' THEN 'Semi-Finished'
              WHEN 'FERT' THEN 'Finished Good' WHEN 'VERP' THEN 'Packaging'
              WHEN 'HIBE' THEN 'MRO' ELSE 'Unknown' END AS mat_type_label,
         CAST(CAST((2000 * ((description IS NOT NULL AND trim(description, ' ') <> '')::INT
            + (uom IS NOT NULL AND trim(uom, ' ') <> '')::INT
            + (lead_time_days IS NOT NULL)::INT
            + (mrp_controller IS NOT NULL AND trim(mrp_controller, ' ') <> '')::INT
            + (lot_size IS NOT NULL)::INT + (standard_cost_usd IS NOT NULL)::INT) + 6) // 12
            AS DECIMAL(5,0)) / 10 AS DECIMAL(4,1)) AS completeness_score
  FROM material_master),
i AS (
  SELECT material_id, plant, storage_location, coalesce(qty_on_hand, 0) AS qty_on_hand,
         qty_available, qty_blocked, qty_qc_hold, unit_value_usd,
         coalesce(total_value_usd, 0) AS total_value_usd, last_movement_date, snapshot_date,
         CAST(date_diff('day', last_movement_date, DATE '2024-12-31') AS INTEGER)
           AS days_since_movement
  FROM inventory_balance)
SELECT i.*,
       CASE WHEN days_since_movement <= 30 THEN '0-30 days'
            WHEN days_since_movement <= 90 THEN '31-90 days'
            WHEN days_since_movement <= 180 THEN '91-180 days'
            WHEN days_since_movement <= 365 THEN '181-365 days'
            ELSE '365+ days (excess/obsolete risk)' END AS aging_bucket,
       m.mat_id, m.description, m.status, m.mat_type_label, m.completeness_score,
       coalesce(days_since_movement > 365, false) AS excess_risk_flag,
       coalesce(days_since_movement > 180 AND total_value_usd > 5000, false)
         AS high_value_no_move
FROM i LEFT JOIN m ON m.mat_id = i.material_id
"""

AGING_SUMMARY_SQL = f"""
SELECT aging_bucket, CAST(count(material_id) AS BIGINT) AS record_count,
       CAST(coalesce(sum(total_value_usd), 0) AS DECIMAL(28,2)) AS total_value
FROM ({AGING_MART_SQL}) mart GROUP BY aging_bucket
"""

EXCESS_REPORT_SQL = f"""
SELECT material_id, plant, storage_location, total_value_usd, days_since_movement,
       aging_bucket, status, excess_risk_flag, high_value_no_move
FROM ({AGING_MART_SQL}) mart WHERE excess_risk_flag OR high_value_no_move
"""

OBSOLETE_EXPOSURE_SQL = """
SELECT i.plant, m.lifecycle_status, CAST(count(*) AS BIGINT) AS stock_rows,
       CAST(sum(coalesce(i.total_value_usd, 0)) AS DECIMAL(28,2)) AS exposed_value_usd
FROM inventory_balance i JOIN material_master m ON m.material_id = i.material_id
WHERE m.lifecycle_status IN ('OBSOLETE', 'BLOCKED', 'DISCONTINUED')
GROUP BY i.plant, m.lifecycle_status
"""
