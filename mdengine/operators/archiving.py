"""Which retired materials nothing needs any more."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PROBLEM_STATUSES, is_exactly
from ..session import materialize, materialize_counted
from .purchasing import latest_values, open_lines


def archivable_materials(materials: DataFrame, bom_header: DataFrame, bom_item: DataFrame, inventory: DataFrame,
                         po_header: DataFrame, po_line: DataFrame, as_of: _dt.date) -> DataFrame:
    """``material_id, lifecycle_status`` of retired materials without stock, open orders or a living assembly.

    A material stays while a BOM in use has it in a parent that stays; a parent missing from the
    master stays too.  So the search starts from the parents that stay for a reason of their own and
    follows their components down, level by level.  Retired assemblies that only hold each other go together."""
    retired = latest_values(materials, "lifecycle_status").filter(F.col("lifecycle_status").isin(*PROBLEM_STATUSES))
    needed = (inventory.filter("qty_on_hand != 0").select("material_id")
              .union(open_lines(po_header, po_line, as_of).select("material_id")))
    idle = materialize(retired.join(needed, "material_id", "left_anti"), "idle-materials")

    in_use = bom_header.filter(is_exactly("bom_status", "ACTIVE") & (F.col("valid_to") >= F.lit(as_of))).select(
        "bom_number", F.col("parent_material").alias("parent"))
    links = (bom_item.select("bom_number", F.col("component_material").alias("material_id"))
             .join(idle, "material_id", "left_semi").join(in_use, "bom_number").select("parent", "material_id").distinct())
    links = materialize(links, "idle-components")
    ids = lambda df: df.select(F.col("material_id").alias("parent"))
    reached, seen = materialize_counted(
        links.join(ids(idle), "parent", "left_anti").select("material_id").distinct(), "kept-materials")
    kept = reached
    while seen["rows"]:
        reached, seen = materialize_counted(
            links.join(ids(reached), "parent", "left_semi").select("material_id").distinct()
            .join(kept, "material_id", "left_anti"), "kept-materials")
        kept = materialize(kept.union(reached), "kept-materials")
    return idle.join(kept, "material_id", "left_anti")


def archive_report(archived: DataFrame, bom_header: DataFrame, plants: DataFrame) -> DataFrame:
    """Archived materials with the number of their BOMs and plants."""
    boms = bom_header.groupBy(F.col("parent_material").alias("material_id")).agg(F.count_distinct("bom_number").alias("boms"))
    views = plants.groupBy("material_id").agg(F.count_distinct("plant").alias("plants"))
    none = F.lit(0).cast("long")
    return archived.join(boms, "material_id", "left").join(views, "material_id", "left").select(
        "material_id", "lifecycle_status", F.coalesce("boms", none).alias("boms"), F.coalesce("plants", none).alias("plants"))


# Reference SQL (DuckDB dialect) over views named after the raw tables.
ARCHIVED_MATERIALS_SQL = """
WITH RECURSIVE latest AS (
  SELECT material_id, max(lifecycle_status) AS lifecycle_status FROM material_master m
  WHERE last_changed_date = (SELECT max(last_changed_date) FROM material_master x WHERE x.material_id = m.material_id)
  GROUP BY material_id),
lines AS (
  SELECT material_id, po_number FROM purchase_order_line GROUP BY po_number, line_number, material_id
  HAVING count(*) FILTER (actual_delivery_date <= DATE '2024-12-31') = 0),
idle AS (
  SELECT * FROM latest WHERE lifecycle_status IN ('OBSOLETE', 'BLOCKED', 'DISCONTINUED')
  AND material_id NOT IN (SELECT material_id FROM inventory_balance WHERE qty_on_hand <> 0)
  AND material_id NOT IN (SELECT l.material_id FROM lines l JOIN purchase_order_header o USING (po_number)
                          WHERE o.po_date <= DATE '2024-12-31' AND o.status IS DISTINCT FROM 'CANCELLED')),
links AS (
  SELECT DISTINCT parent_material AS parent, component_material AS part
  FROM bom_header h JOIN bom_item USING (bom_number) WHERE bom_status = 'ACTIVE' AND h.valid_to >= DATE '2024-12-31'),
kept(id) AS (
  SELECT part FROM links WHERE parent NOT IN (SELECT material_id FROM idle)
  UNION SELECT part FROM links JOIN kept ON parent = id)
SELECT material_id, lifecycle_status,
       (SELECT count(DISTINCT bom_number) FROM bom_header WHERE parent_material = idle.material_id) AS boms,
       (SELECT count(DISTINCT plant) FROM plant_material_view p WHERE p.material_id = idle.material_id) AS plants
FROM idle WHERE material_id NOT IN (SELECT id FROM kept)
"""
