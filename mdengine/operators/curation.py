"""Material curation: plant coverage, completeness, inventory totals, the
curated material table and the curation run's own exception rules.

Child tables (plant views, stock rows) are aggregated to one row per material
before they are joined, so a join never multiplies curated rows and each
shuffle moves one row per material.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import completeness_fields, completeness_score, concat_text, is_exactly
from .quality import RowRule, run_rules

COMPLETENESS_THRESHOLD = 70


def plant_coverage(plant_view: DataFrame) -> DataFrame:
    """Per material: distinct plants, their sorted comma list, and whether any
    plant row is ``BLOCKED``.  Plant codes form a small fixed set, so each
    material's set of plants is bounded and one map-side-combined aggregate
    does the work."""
    plants = F.collect_set("plant")
    return plant_view.groupBy("material_id").agg(
        F.size(plants).cast("long").alias("plant_count"),
        F.array_join(F.array_sort(plants), ",").alias("plants"),
        F.bool_or(is_exactly("plant_status", "BLOCKED")).alias("has_blocked_plant"))


def completeness_scores(materials: DataFrame) -> DataFrame:
    """Per material row: how many of the six critical fields are filled and
    the completeness percentage (one decimal)."""
    filled = completeness_fields("description", "uom", "lead_time_days", "mrp_controller",
                                 "lot_size", "standard_cost_usd")
    return materials.select("material_id", filled.cast("int").alias("filled_fields")) \
        .withColumn("completeness_score", completeness_score("filled_fields"))


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Per material: summed stock quantity and value (0 when all null),
    distinct stocking plants (a bounded set) and the latest movement."""
    return inventory.groupBy("material_id").agg(
        F.coalesce(F.sum("qty_on_hand"), F.lit(0)).cast("decimal(23,2)").alias("total_qty_on_hand"),
        F.coalesce(F.sum("total_value_usd"), F.lit(0)).cast("decimal(28,2)")
        .alias("total_inventory_value"),
        F.size(F.collect_set("plant")).cast("long").alias("plant_inventory_count"),
        F.max("last_movement_date").alias("last_movement_date"))


def score_standardized(standardized: DataFrame) -> DataFrame:
    """Add ``completeness_score`` to standardized material rows."""
    filled = completeness_fields("description", "uom", "lead_time_days", "planner",
                                 "lot_size", "std_cost")
    return standardized.withColumn("completeness_score", completeness_score(filled))


def curate_materials(standardized: DataFrame, plant_view: DataFrame,
                     inventory: DataFrame) -> DataFrame:
    """Standardized materials enriched with plant coverage, completeness and
    inventory totals; one row per standardized row."""
    cov = plant_coverage(plant_view).withColumnRenamed("material_id", "_cov_id")
    inv = inventory_summary(inventory).withColumnRenamed("material_id", "_inv_id")
    base = score_standardized(standardized)
    out = (base.join(cov, base["mat_id"] == cov["_cov_id"], "left")
           .join(inv, base["mat_id"] == inv["_inv_id"], "left"))
    return out.select(
        *standardized.columns,
        F.coalesce("plant_count", F.lit(0)).cast("long").alias("plant_count"),
        "plants", "has_blocked_plant",
        (F.coalesce("plant_count", F.lit(0)) > 0).alias("has_plant_view"),
        "completeness_score",
        F.coalesce("total_qty_on_hand", F.lit(0)).cast("decimal(23,2)").alias("total_qty_on_hand"),
        F.coalesce("total_inventory_value", F.lit(0)).cast("decimal(28,2)")
        .alias("total_inventory_value"),
        "plant_inventory_count", "last_movement_date")


PIPE_MAT_001 = RowRule(
    "PIPE-MAT-001", "Invalid unit of measure in curated material", "CRITICAL", "Material",
    "Quantities of the material cannot be used in analytics.",
    table="curated", entity="mat_id",
    condition=lambda as_of: ~F.col("uom_is_valid"),
    detail=lambda: concat_text("Invalid UOM '", F.col("uom"), "' - rejected from analytics layer"))

PIPE_MAT_002 = RowRule(
    "PIPE-MAT-002", "Active material below completeness threshold", "HIGH", "Material",
    "Planning and purchasing run on incomplete master data.",
    table="curated", entity="mat_id",
    condition=lambda as_of: (is_exactly("status", "ACTIVE")
                             & (F.col("completeness_score") < COMPLETENESS_THRESHOLD)),
    detail=lambda: concat_text("Completeness score ", F.col("completeness_score"),
                               f"% below {COMPLETENESS_THRESHOLD}% threshold"))

PIPELINE_RULES = (PIPE_MAT_001, PIPE_MAT_002)
PIPELINE_EXCEPTION_COLUMNS = ["rule_id", "entity_id", "severity", "detail"]


def pipeline_exceptions(curated: DataFrame, rules=PIPELINE_RULES) -> DataFrame:
    """The curation run's exception rows in four columns; both rules are
    judged in one scan of the curated table."""
    return (run_rules({"curated": curated}, None, rules)
            .select(*PIPELINE_EXCEPTION_COLUMNS))


# Reference SQL (DuckDB dialect) over views named after the raw tables.
PLANT_COVERAGE_SQL = """
SELECT material_id, CAST(count(DISTINCT plant) AS BIGINT) AS plant_count,
       coalesce(array_to_string(list_sort(list(DISTINCT plant) FILTER (WHERE plant IS NOT NULL)),
                ','), '') AS plants,
       bool_or(coalesce(plant_status = 'BLOCKED', false)) AS has_blocked_plant
FROM plant_material_view GROUP BY material_id
"""

COMPLETENESS_SCORES_SQL = """
WITH f AS (
  SELECT material_id,
         CAST((description IS NOT NULL AND trim(description, ' ') <> '')::INT
            + (uom IS NOT NULL AND trim(uom, ' ') <> '')::INT
            + (lead_time_days IS NOT NULL)::INT
            + (mrp_controller IS NOT NULL AND trim(mrp_controller, ' ') <> '')::INT
            + (lot_size IS NOT NULL)::INT + (standard_cost_usd IS NOT NULL)::INT AS INTEGER)
           AS filled_fields
  FROM material_master)
SELECT material_id, filled_fields,
       CAST(CAST((2000 * filled_fields + 6) // 12 AS DECIMAL(5,0)) / 10 AS DECIMAL(4,1))
         AS completeness_score
FROM f
"""

INVENTORY_SUMMARY_SQL = """
SELECT material_id,
       CAST(coalesce(sum(qty_on_hand), 0) AS DECIMAL(23,2)) AS total_qty_on_hand,
       CAST(coalesce(sum(total_value_usd), 0) AS DECIMAL(28,2)) AS total_inventory_value,
       CAST(count(DISTINCT plant) AS BIGINT) AS plant_inventory_count,
       max(last_movement_date) AS last_movement_date
FROM inventory_balance GROUP BY material_id
"""

PIPE_MAT_001_SQL = """
SELECT 'PIPE-MAT-001' AS rule_id, material_id AS entity_id, 'CRITICAL' AS severity,
       'Invalid UOM ''' || coalesce(uom, '') || ''' - rejected from analytics layer' AS detail
FROM material_master
WHERE uom IS NULL OR uom NOT IN ('EA','KG','L','M','PC','SET','BOX','G','ML','FT','LB','TON','ROL')
"""

PIPE_MAT_002_SQL = """
WITH s AS (
  SELECT material_id, lifecycle_status,
         CAST(CAST((2000 * ((description IS NOT NULL AND trim(description, ' ') <> '')::INT
            + (uom IS NOT NULL AND trim(uom, ' ') <> '')::INT
            + (lead_time_days IS NOT NULL)::INT
            + (mrp_controller IS NOT NULL AND trim(mrp_controller, ' ') <> '')::INT
            + (lot_size IS NOT NULL)::INT + (standard_cost_usd IS NOT NULL)::INT) + 6) // 12
            AS DECIMAL(5,0)) / 10 AS DECIMAL(4,1)) AS completeness_score
  FROM material_master)
SELECT 'PIPE-MAT-002' AS rule_id, material_id AS entity_id, 'HIGH' AS severity,
       'Completeness score ' || CAST(completeness_score AS VARCHAR) || '% below 70% threshold'
         AS detail
FROM s WHERE lifecycle_status = 'ACTIVE' AND completeness_score < 70
"""

CURATION_EXCEPTIONS_SQL = (f"SELECT * FROM ({PIPE_MAT_001_SQL}) a\nUNION ALL\n"
                           f"SELECT * FROM ({PIPE_MAT_002_SQL}) b")

def _curated_sql() -> str:
    from .standardize import STANDARDIZE_MATERIALS_SQL
    return f"""
WITH s AS ({STANDARDIZE_MATERIALS_SQL}),
c AS ({PLANT_COVERAGE_SQL}),
i AS ({INVENTORY_SUMMARY_SQL})
SELECT s.*, coalesce(c.plant_count, 0) AS plant_count, c.plants, c.has_blocked_plant,
       coalesce(c.plant_count, 0) > 0 AS has_plant_view,
       CAST(CAST((2000 * ((s.description IS NOT NULL AND trim(s.description, ' ') <> '')::INT
            + (s.uom IS NOT NULL AND trim(s.uom, ' ') <> '')::INT
            + (s.lead_time_days IS NOT NULL)::INT
            + (s.planner IS NOT NULL AND trim(s.planner, ' ') <> '')::INT
            + (s.lot_size IS NOT NULL)::INT + (s.std_cost IS NOT NULL)::INT) + 6) // 12
            AS DECIMAL(5,0)) / 10 AS DECIMAL(4,1)) AS completeness_score,
       coalesce(i.total_qty_on_hand, 0) AS total_qty_on_hand,
       coalesce(i.total_inventory_value, 0) AS total_inventory_value,
       i.plant_inventory_count, i.last_movement_date
FROM s LEFT JOIN c ON c.material_id = s.mat_id LEFT JOIN i ON i.material_id = s.mat_id
"""


CURATE_MATERIALS_SQL = _curated_sql()
