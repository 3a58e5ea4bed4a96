"""The thirteen master-data rules, ready to run through
:func:`mdengine.operators.quality.run_rules`.

"Blank" means null, empty or only spaces.  Statuses, flags and codes are
compared case-sensitively and untrimmed.  Details print a null as nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (PROBLEM_STATUSES, VALID_UOMS, blank, concat_text,
                                 days_between, in_values, is_exactly)
from .quality import QueryRule, RowRule, SqlRule

ACTIVE = "ACTIVE"


def active_status() -> F.Column:
    return is_exactly("lifecycle_status", ACTIVE)


def _active_supplier() -> F.Column:
    return is_exactly("active", "Y")


def _never_broadcast(keys: DataFrame) -> DataFrame:
    """For joins with the keys of a large table.  Its compressed files can look small enough to
    send to every executor, while the unpacked keys fill gigabytes there."""
    return keys.hint("merge")


def _spread(keys: DataFrame, key: str) -> DataFrame:
    """For keys of a large table that are sorted for a join: deals them to all shuffle partitions.
    Adaptive execution merges partitions by their compressed size, but ids in a row compress to a
    tenth of what a task needs to sort them."""
    return keys.repartition(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _mat_005(t: Mapping[str, DataFrame], as_of: _dt.date) -> DataFrame:
    mats = t["material_master"].filter(active_status())
    plants = _never_broadcast(_spread(t["plant_material_view"].select("material_id"), "material_id"))
    return (mats.join(plants, "material_id", "left_anti")
            .select(F.col("material_id").alias("entity_id"),
                    concat_text("Material type: ", F.col("material_type")).alias("detail")))


def _bom_001(t: Mapping[str, DataFrame], as_of: _dt.date) -> DataFrame:
    heads = (t["bom_header"].filter(is_exactly("bom_status", ACTIVE))
             .select("bom_number", "parent_material", F.col("plant").alias("plant")))
    items = t["bom_item"].select("bom_number", "component_material")
    bad = (t["material_master"].filter(F.col("lifecycle_status").isin(list(PROBLEM_STATUSES)))
           .select(F.col("material_id").alias("component_material"), "lifecycle_status"))
    return (_never_broadcast(heads).join(items, "bom_number").join(_never_broadcast(bad), "component_material")
            .select(F.col("component_material").alias("entity_id"),
                    concat_text("BOM: ", F.col("bom_number"), ", Parent: ", F.col("parent_material"),
                                ", Component status: ", F.col("lifecycle_status")).alias("detail"),
                    "plant"))


def _known_materials(t: Mapping[str, DataFrame]) -> DataFrame:
    """Material ids of the master; the same subplan for every rule that looks
    for unknown materials, so one shuffle of it serves them all."""
    return _never_broadcast(t["material_master"].select(F.col("material_id").alias("_known_id")))


def _bom_002(t: Mapping[str, DataFrame], as_of: _dt.date) -> DataFrame:
    items = t["bom_item"].select("bom_number", "component_material")
    known = _known_materials(t)
    return (items.join(known, items["component_material"] == known["_known_id"], "left_anti")
            .select(F.col("component_material").alias("entity_id"),
                    concat_text("BOM: ", F.col("bom_number")).alias("detail")))


def _inv_002(t: Mapping[str, DataFrame], as_of: _dt.date) -> DataFrame:
    inv = t["inventory_balance"].select("material_id", "plant", "qty_on_hand")
    known = _known_materials(t)
    return (inv.join(known, inv["material_id"] == known["_known_id"], "left_anti")
            .select(F.col("material_id").alias("entity_id"),
                    concat_text("Plant: ", F.col("plant"), ", Qty: ",
                                F.col("qty_on_hand").cast("decimal(38,2)")).alias("detail"),
                    "plant"))


MAT_001 = RowRule(
    "MAT-001", "Missing material description", "HIGH", "Material",
    "Buyers and planners cannot tell what the material is, so orders and picks go wrong.",
    table="material_master", entity="material_id",
    condition=lambda as_of: blank("description"),
    detail=lambda: F.lit("Description is blank or null"))

MAT_002 = RowRule(
    "MAT-002", "Invalid unit of measure", "CRITICAL", "Material",
    "Quantities cannot be converted or costed, which breaks planning and valuation.",
    table="material_master", entity="material_id",
    condition=lambda as_of: ~in_values("uom", VALID_UOMS),
    detail=lambda: concat_text("UOM value: ", F.col("uom")))

MAT_003 = RowRule(
    "MAT-003", "Active material missing MRP controller", "HIGH", "Material",
    "No planner owns the material, so shortages and exceptions go unattended.",
    table="material_master", entity="material_id",
    condition=lambda as_of: active_status() & blank("mrp_controller"),
    detail=lambda: concat_text("Lifecycle: ", F.col("lifecycle_status"), ", MRP controller: NULL"))

MAT_004 = RowRule(
    "MAT-004", "Active material missing lead time", "HIGH", "Material",
    "Requirements planning cannot schedule replenishment without a lead time.",
    table="material_master", entity="material_id",
    condition=lambda as_of: active_status() & F.col("lead_time_days").isNull(),
    detail=lambda: concat_text("Procurement type: ", F.col("procurement_type")))

MAT_005 = QueryRule(
    "MAT-005", "Active material with no plant view", "CRITICAL", "Material",
    "The material cannot be planned, stocked or procured in any plant.",
    reads=("material_master", "plant_material_view"), build=_mat_005)

MAT_006 = RowRule(
    "MAT-006", "Reorder point set without lead time", "MEDIUM", "Material",
    "Reorder-point planning triggers orders that cannot be timed.",
    table="material_master", entity="material_id",
    condition=lambda as_of: (F.col("reorder_point") > 0) & F.col("lead_time_days").isNull(),
    detail=lambda: concat_text("Reorder point: ", F.col("reorder_point").cast("long")))

BOM_001 = QueryRule(
    "BOM-001", "Active BOM using obsolete/blocked component", "CRITICAL", "BOM",
    "Production orders will call for parts that can no longer be bought or used.",
    reads=("bom_header", "bom_item", "material_master"), build=_bom_001)

BOM_002 = QueryRule(
    "BOM-002", "BOM component references non-existent material", "CRITICAL", "BOM",
    "The structure cannot be exploded or costed because a component is unknown.",
    reads=("bom_item", "material_master"), build=_bom_002)

SUP_001 = RowRule(
    "SUP-001", "Active supplier missing payment terms", "HIGH", "Supplier",
    "Invoices cannot be scheduled for payment, risking late fees and disputes.",
    table="supplier_master", entity="supplier_id",
    condition=lambda as_of: _active_supplier() & blank("payment_terms"),
    detail=lambda: concat_text(F.col("supplier_name")))

SUP_002 = RowRule(
    "SUP-002", "Supplier missing tax ID", "HIGH", "Supplier",
    "Payments may breach tax reporting and withholding obligations.",
    table="supplier_master", entity="supplier_id",
    condition=lambda as_of: _active_supplier() & blank("tax_id"),
    detail=lambda: concat_text(F.col("supplier_name")))

SUP_003 = RowRule(
    "SUP-003", "Single-source high-risk supplier", "HIGH", "Supplier",
    "A single failing supplier can stop supply with no alternative source.",
    table="supplier_master", entity="supplier_id",
    condition=lambda as_of: (is_exactly("single_source_flag", "Y")
                             & is_exactly("risk_category", "HIGH") & _active_supplier()),
    detail=lambda: concat_text(F.col("supplier_name"), " | Risk: ", F.col("risk_category"),
                               " | Country: ", F.col("country")))

INV_001 = RowRule(
    "INV-001", "High-value inventory no movement 365+ days", "HIGH", "Inventory",
    "Capital is tied up in stock that may have to be written off.",
    table="inventory_balance", entity="material_id", plant="plant",
    condition=lambda as_of: ((days_between("last_movement_date", as_of) > 365)
                             & (F.col("total_value_usd") > F.lit(10000))),
    detail=lambda: concat_text(
        "Plant: ", F.col("plant"), ", Value: $",
        F.round("total_value_usd", 0).cast("decimal(38,0)"), ".0, Last movement: ",
        F.date_format("last_movement_date", "yyyy-MM-dd")))

INV_002 = QueryRule(
    "INV-002", "Inventory exists for non-existent material", "CRITICAL", "Inventory",
    "Stock cannot be valued, planned or consumed against an unknown material.",
    reads=("inventory_balance", "material_master"), build=_inv_002)

DEFAULT_RULES = (MAT_001, MAT_002, MAT_003, MAT_004, MAT_005, MAT_006, BOM_001, BOM_002,
                 SUP_001, SUP_002, SUP_003, INV_001, INV_002)
RULES_BY_ID = {r.rule_id: r for r in DEFAULT_RULES}
RULE_TABLES = ("material_master", "plant_material_view", "bom_header", "bom_item",
               "supplier_master", "inventory_balance")

# A rule supplied as SQL text: purchase order lines that name a material the
# master does not know.  It shows how a team adds its own checks.
UNKNOWN_ORDER_MATERIAL = SqlRule(
    "PO-001", "Order line for unknown material", "HIGH", "Purchasing",
    "Receipts cannot be posted to stock or costed for an unknown material.",
    reads=("purchase_order_line", "material_master"),
    sql="""
        SELECT l.material_id AS entity_id,
               concat('PO: ', CAST(l.po_number AS STRING),
                      ', Line: ', coalesce(CAST(l.line_number AS STRING), '')) AS detail
        FROM {purchase_order_line} l
        LEFT ANTI JOIN {material_master} m ON l.material_id = m.material_id
    """)


# Reference SQL (DuckDB dialect) for each rule, over views named after the raw
# tables, returning the rule's five columns.  Tests compare the rules with it.
RULE_SQL = {
    "MAT-001": """
SELECT material_id AS entity_id, 'MAT-001' AS rule_id,
       'Missing material description' AS rule_name, 'HIGH' AS severity,
       'Description is blank or null' AS detail
FROM material_master WHERE description IS NULL OR trim(description, ' ') = ''
""",
    "MAT-002": """
SELECT material_id AS entity_id, 'MAT-002' AS rule_id, 'Invalid unit of measure' AS rule_name,
       'CRITICAL' AS severity, 'UOM value: ' || coalesce(uom, '') AS detail
FROM material_master
WHERE uom IS NULL OR uom NOT IN ('EA','KG','L','M','PC','SET','BOX','G','ML','FT','LB','TON','ROL')
""",
    "MAT-003": """
SELECT material_id AS entity_id, 'MAT-003' AS rule_id,
       'Active material missing MRP controller' AS rule_name, 'HIGH' AS severity,
       'Lifecycle: ACTIVE, MRP controller: NULL' AS detail
FROM material_master
WHERE lifecycle_status = 'ACTIVE' AND (mrp_controller IS NULL OR trim(mrp_controller, ' ') = '')
""",
    "MAT-004": """
SELECT material_id AS entity_id, 'MAT-004' AS rule_id,
       'Active material missing lead time' AS rule_name, 'HIGH' AS severity,
       'Procurement type: ' || coalesce(procurement_type, '') AS detail
FROM material_master WHERE lifecycle_status = 'ACTIVE' AND lead_time_days IS NULL
""",
    "MAT-005": """
SELECT m.material_id AS entity_id, 'MAT-005' AS rule_id,
       'Active material with no plant view' AS rule_name, 'CRITICAL' AS severity,
       'Material type: ' || coalesce(m.material_type, '') AS detail
FROM material_master m
WHERE m.lifecycle_status = 'ACTIVE'
  AND NOT EXISTS (SELECT 1 FROM plant_material_view p WHERE p.material_id = m.material_id)
""",
    "MAT-006": """
SELECT material_id AS entity_id, 'MAT-006' AS rule_id,
       'Reorder point set without lead time' AS rule_name, 'MEDIUM' AS severity,
       'Reorder point: ' || CAST(reorder_point AS VARCHAR) AS detail
FROM material_master WHERE reorder_point > 0 AND lead_time_days IS NULL
""",
    "BOM-001": """
SELECT i.component_material AS entity_id, 'BOM-001' AS rule_id,
       'Active BOM using obsolete/blocked component' AS rule_name, 'CRITICAL' AS severity,
       'BOM: ' || h.bom_number || ', Parent: ' || coalesce(h.parent_material, '')
         || ', Component status: ' || m.lifecycle_status AS detail
FROM bom_header h JOIN bom_item i ON h.bom_number = i.bom_number
JOIN material_master m ON m.material_id = i.component_material
WHERE h.bom_status = 'ACTIVE' AND m.lifecycle_status IN ('OBSOLETE', 'BLOCKED', 'DISCONTINUED')
""",
    "BOM-002": """
SELECT i.component_material AS entity_id, 'BOM-002' AS rule_id,
       'BOM component references non-existent material' AS rule_name, 'CRITICAL' AS severity,
       'BOM: ' || coalesce(i.bom_number, '') AS detail
FROM bom_item i
WHERE i.component_material IS NULL OR NOT EXISTS
  (SELECT 1 FROM material_master m WHERE m.material_id = i.component_material)
""",
    "SUP-001": """
SELECT supplier_id AS entity_id, 'SUP-001' AS rule_id,
       'Active supplier missing payment terms' AS rule_name, 'HIGH' AS severity,
       coalesce(supplier_name, '') AS detail
FROM supplier_master
WHERE active = 'Y' AND (payment_terms IS NULL OR trim(payment_terms, ' ') = '')
""",
    "SUP-002": """
SELECT supplier_id AS entity_id, 'SUP-002' AS rule_id, 'Supplier missing tax ID' AS rule_name,
       'HIGH' AS severity, coalesce(supplier_name, '') AS detail
FROM supplier_master WHERE active = 'Y' AND (tax_id IS NULL OR trim(tax_id, ' ') = '')
""",
    "SUP-003": """
SELECT supplier_id AS entity_id, 'SUP-003' AS rule_id,
       'Single-source high-risk supplier' AS rule_name, 'HIGH' AS severity,
       coalesce(supplier_name, '') || ' | Risk: HIGH | Country: ' || coalesce(country, '') AS detail
FROM supplier_master WHERE single_source_flag = 'Y' AND risk_category = 'HIGH' AND active = 'Y'
""",
    "INV-001": """
SELECT material_id AS entity_id, 'INV-001' AS rule_id,
       'High-value inventory no movement 365+ days' AS rule_name, 'HIGH' AS severity,
       'Plant: ' || coalesce(plant, '') || ', Value: $'
         || CAST(CAST(round(total_value_usd, 0) AS DECIMAL(38,0)) AS VARCHAR)
         || '.0, Last movement: ' || strftime(last_movement_date, '%Y-%m-%d') AS detail
FROM inventory_balance
WHERE date_diff('day', last_movement_date, DATE '2024-12-31') > 365
  AND total_value_usd > 10000
""",
    "INV-002": """
SELECT i.material_id AS entity_id, 'INV-002' AS rule_id,
       'Inventory exists for non-existent material' AS rule_name, 'CRITICAL' AS severity,
       'Plant: ' || coalesce(i.plant, '') || ', Qty: '
         || coalesce(CAST(i.qty_on_hand AS VARCHAR), '') AS detail
FROM inventory_balance i
WHERE NOT EXISTS (SELECT 1 FROM material_master m WHERE m.material_id = i.material_id)
""",
}

def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


EXCEPTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT rule_id, rule_name, severity, {_sql_text(RULES_BY_ID[k].domain)} AS domain, "
    f"entity_id, detail, {_sql_text(RULES_BY_ID[k].business_impact)} AS business_impact "
    f"FROM ({sql}) r_{k.replace('-', '_')}"
    for k, sql in RULE_SQL.items())

RULE_COUNTS_SQL = f"""
WITH e AS ({EXCEPTIONS_SQL}),
catalog(rule_id, rule_name, severity, domain) AS (VALUES
  ('MAT-001', 'Missing material description', 'HIGH', 'Material'),
  ('MAT-002', 'Invalid unit of measure', 'CRITICAL', 'Material'),
  ('MAT-003', 'Active material missing MRP controller', 'HIGH', 'Material'),
  ('MAT-004', 'Active material missing lead time', 'HIGH', 'Material'),
  ('MAT-005', 'Active material with no plant view', 'CRITICAL', 'Material'),
  ('MAT-006', 'Reorder point set without lead time', 'MEDIUM', 'Material'),
  ('BOM-001', 'Active BOM using obsolete/blocked component', 'CRITICAL', 'BOM'),
  ('BOM-002', 'BOM component references non-existent material', 'CRITICAL', 'BOM'),
  ('SUP-001', 'Active supplier missing payment terms', 'HIGH', 'Supplier'),
  ('SUP-002', 'Supplier missing tax ID', 'HIGH', 'Supplier'),
  ('SUP-003', 'Single-source high-risk supplier', 'HIGH', 'Supplier'),
  ('INV-001', 'High-value inventory no movement 365+ days', 'HIGH', 'Inventory'),
  ('INV-002', 'Inventory exists for non-existent material', 'CRITICAL', 'Inventory'))
SELECT c.rule_id, c.rule_name, c.severity, c.domain,
       CAST((SELECT count(*) FROM e WHERE e.rule_id = c.rule_id) AS BIGINT) AS violations
FROM catalog c
"""

SCORECARD_SQL = f"""
WITH e AS ({EXCEPTIONS_SQL}),
d(domain) AS (VALUES ('Material'), ('BOM'), ('Supplier'), ('Inventory')),
per AS (
  SELECT d.domain,
         CAST(count(e.rule_id) FILTER (WHERE e.severity = 'CRITICAL') AS BIGINT) AS critical,
         CAST(count(e.rule_id) FILTER (WHERE e.severity = 'HIGH') AS BIGINT) AS high,
         CAST(count(e.rule_id) FILTER (WHERE e.severity = 'MEDIUM') AS BIGINT) AS medium
  FROM d LEFT JOIN e ON e.domain = d.domain GROUP BY d.domain)
SELECT domain, critical, high, medium, critical + high + medium AS total FROM per
UNION ALL
SELECT 'TOTAL', CAST(sum(critical) AS BIGINT), CAST(sum(high) AS BIGINT),
       CAST(sum(medium) AS BIGINT), CAST(sum(critical + high + medium) AS BIGINT) FROM per
"""
