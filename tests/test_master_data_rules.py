"""Master-data and curation rules on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from mdengine.operators import curation, quality, rules
from mdengine.sources.tables import TABLE_SCHEMAS

AS_OF = dt.date(2024, 12, 31)


def table(spark, name, *rows):
    """A raw table of the given values; columns that a row leaves out are null."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def found(rule, tables):
    return sorted((r.entity_id, r.detail) for r in quality.rule_violations(rule, tables, AS_OF).collect())


def test_active_materials_need_a_planner(spark):
    rows = [("M1", "ACTIVE", None), ("M2", "ACTIVE", "  "), ("M3", "ACTIVE", "P1"), ("M4", "OBSOLETE", None),
            ("M5", None, None), ("M6", "active", None), ("M1", "ACTIVE", None)]
    mats = table(spark, "material_master", *[{"material_id": m, "lifecycle_status": s, "mrp_controller": c} for m, s, c in rows])
    detail = "Lifecycle: ACTIVE, MRP controller: NULL"
    assert found(rules.MAT_003, {"material_master": mats}) == [("M1", detail), ("M1", detail), ("M2", detail)]


def test_active_materials_need_a_lead_time(spark):
    rows = [("M1", "ACTIVE", None, "F"), ("M2", "ACTIVE", None, None), ("M3", "ACTIVE", 0, "F"), ("M4", "BLOCKED", None, "F")]
    mats = table(spark, "material_master", *[
        {"material_id": m, "lifecycle_status": s, "lead_time_days": days, "procurement_type": p} for m, s, days, p in rows])
    assert found(rules.MAT_004, {"material_master": mats}) == [("M1", "Procurement type: F"), ("M2", "Procurement type: ")]


def test_active_materials_need_a_plant(spark):
    mats = table(spark, "material_master", *[
        {"material_id": m, "lifecycle_status": s, "material_type": "ROH"}
        for m, s in [("M1", "ACTIVE"), ("M2", "ACTIVE"), ("M3", "OBSOLETE"), (None, "ACTIVE")]])
    plants = table(spark, "plant_material_view", {"material_id": "M2", "plant": "US01"}, {"material_id": None, "plant": "US01"})
    got = quality.rule_violations(rules.MAT_005, {"material_master": mats, "plant_material_view": plants}, AS_OF).collect()
    assert sorted((r.entity_id or "", r.detail) for r in got) == [("", "Material type: ROH"), ("M1", "Material type: ROH")]


def test_active_structures_must_not_use_retired_parts(spark):
    heads = table(spark, "bom_header", *[
        {"bom_number": b, "parent_material": p, "bom_status": s, "plant": "US01"}
        for b, p, s in [("B1", "P1", "ACTIVE"), ("B2", "P2", "INACTIVE"), ("B3", None, "ACTIVE")]])
    items = table(spark, "bom_item", *[
        {"bom_number": b, "component_material": c}
        for b, c in [("B1", "OLD"), ("B1", "GOOD"), ("B1", "STOP"), ("B2", "OLD"), ("B3", "OLD"), ("B9", "OLD"), ("B1", None)]])
    mats = table(spark, "material_master", *[
        {"material_id": m, "lifecycle_status": s} for m, s in [("OLD", "OBSOLETE"), ("STOP", "BLOCKED"), ("GOOD", "ACTIVE")]])
    assert found(rules.BOM_001, {"bom_header": heads, "bom_item": items, "material_master": mats}) == [
        ("OLD", "BOM: B1, Parent: P1, Component status: OBSOLETE"),
        ("OLD", "BOM: B3, Parent: , Component status: OBSOLETE"),
        ("STOP", "BOM: B1, Parent: P1, Component status: BLOCKED")]


@pytest.mark.parametrize("rule, column", [(rules.SUP_001, "payment_terms"), (rules.SUP_002, "tax_id")])
def test_active_suppliers_need_terms_and_a_tax_id(spark, rule, column):
    rows = [("S1", "Y", None), ("S2", "Y", " "), ("S3", "Y", "X1"), ("S4", "N", None), ("S5", None, None)]
    suppliers = table(spark, "supplier_master", *[
        {"supplier_id": s, "supplier_name": f"Name {s}", "active": a, column: v} for s, a, v in rows])
    assert found(rule, {"supplier_master": suppliers}) == [("S1", "Name S1"), ("S2", "Name S2")]


def test_risky_suppliers_without_an_alternative(spark):
    rows = [("S1", "Y", "HIGH", "Y", "DE"), ("S2", "Y", "HIGH", "Y", None), ("S3", "N", "HIGH", "Y", "DE"),
            ("S4", "Y", "MEDIUM", "Y", "DE"), ("S5", "Y", "HIGH", "N", "DE"), ("S6", None, "HIGH", "Y", "DE")]
    suppliers = table(spark, "supplier_master", *[
        {"supplier_id": s, "supplier_name": s, "single_source_flag": one, "risk_category": risk, "active": a, "country": c}
        for s, one, risk, a, c in rows])
    assert found(rules.SUP_003, {"supplier_master": suppliers}) == [
        ("S1", "S1 | Risk: HIGH | Country: DE"), ("S2", "S2 | Risk: HIGH | Country: ")]


def test_curated_materials_need_a_unit_and_enough_fields(spark):
    curated = spark.createDataFrame(
        [("M1", "XX", False, "ACTIVE", 66.7), ("M2", "EA", True, "ACTIVE", 83.3), ("M3", None, False, "OBSOLETE", 16.7),
         ("M4", "EA", True, None, 0.0)],
        "mat_id string, uom string, uom_is_valid boolean, status string, completeness_score double")
    got = sorted(tuple(r) for r in curation.pipeline_exceptions(curated).collect())
    assert got == [
        ("PIPE-MAT-001", "M1", "CRITICAL", "Invalid UOM 'XX' - rejected from analytics layer"),
        ("PIPE-MAT-001", "M3", "CRITICAL", "Invalid UOM '' - rejected from analytics layer"),
        ("PIPE-MAT-002", "M1", "HIGH", "Completeness score 66.7% below 70% threshold")]


def test_a_threshold_itself_is_enough(spark):
    limit = float(curation.COMPLETENESS_THRESHOLD)
    curated = spark.createDataFrame([("M1", "EA", True, "ACTIVE", limit)],
                                    "mat_id string, uom string, uom_is_valid boolean, status string, completeness_score double")
    assert curation.pipeline_exceptions(curated).count() == 0
