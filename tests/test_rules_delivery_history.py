"""Rule edge cases, delivery scoring ties and rounding, upsert and history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mdengine.operators import delivery, history, quality, rules, standardize
from mdengine.sources.tables import TABLE_SCHEMAS

AS_OF = dt.date(2024, 12, 31)
TS = dt.datetime(2025, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


def material(mid, desc="d", uom="EA", status="ACTIVE", lead=5, reorder=None, planner="P1",
             proc="E", changed=dt.date(2020, 1, 1), cost="1.00"):
    return (mid, "ROH", desc, uom, status, lead, 1, 1, reorder,
            None if cost is None else Decimal(cost), proc, planner, "N", "US", None,
            dt.date(2020, 1, 1), changed)


def run(spark, mats, rule):
    tables = {"material_master": spark.createDataFrame(mats, TABLE_SCHEMAS["material_master"])}
    return sorted((r.entity_id, r.detail) for r in
                  quality.rule_violations(rule, tables, AS_OF).collect())


def test_blank_means_spaces_only(spark):
    # A tab is content; spaces only or empty are blank.
    mats = [material("M1", desc=None), material("M2", desc="   "), material("M3", desc="\t"),
            material("M4", desc=""), material("M5", desc=" x ")]
    assert [e for e, _ in run(spark, mats, rules.MAT_001)] == ["M1", "M2", "M4"]


def test_uom_is_case_sensitive_and_untrimmed(spark):
    mats = [material("M1", uom="ea"), material("M2", uom=" KG"), material("M3", uom=None),
            material("M4", uom="ROL"), material("M5", uom="")]
    assert run(spark, mats, rules.MAT_002) == [("M1", "UOM value: ea"), ("M2", "UOM value:  KG"),
                                               ("M3", "UOM value: "), ("M5", "UOM value: ")]


def test_reorder_point_rule_and_repeats(spark):
    mats = [material("M1", lead=None, reorder=10), material("M1", lead=None, reorder=10),
            material("M2", lead=None, reorder=0), material("M3", lead=None, reorder=None)]
    assert run(spark, mats, rules.MAT_006) == [("M1", "Reorder point: 10")] * 2


def test_inventory_rules_format_values(spark):
    inv = spark.createDataFrame([
        ("M1", "US01", "0001", Decimal("5.00"), None, None, None, None,
         Decimal("12345.50"), dt.date(2023, 12, 30), AS_OF),
        ("M2", "US01", "0001", Decimal("5.00"), None, None, None, None,
         Decimal("10000.00"), dt.date(2020, 1, 1), AS_OF),   # not strictly above
        ("M3", "DE01", "0001", None, None, None, None, None,
         Decimal("99999.99"), dt.date(2023, 12, 31), AS_OF),  # exactly 366 days
        ("X9", "DE01", "0001", Decimal("7.10"), None, None, None, None,
         None, None, AS_OF),
    ], TABLE_SCHEMAS["inventory_balance"])
    mats = spark.createDataFrame([material("M1"), material("M2"), material("M3")],
                                 TABLE_SCHEMAS["material_master"])
    tables = {"inventory_balance": inv, "material_master": mats}
    inv1 = sorted((r.entity_id, r.detail) for r in
                  quality.rule_violations(rules.INV_001, tables, AS_OF).collect())
    assert inv1 == [("M1", "Plant: US01, Value: $12346.0, Last movement: 2023-12-30"),
                    ("M3", "Plant: DE01, Value: $100000.0, Last movement: 2023-12-31")]
    inv2 = [(r.entity_id, r.detail) for r in
            quality.rule_violations(rules.INV_002, tables, AS_OF).collect()]
    assert inv2 == [("X9", "Plant: DE01, Qty: 7.10")]


def test_scorecard_has_every_domain_and_total(spark):
    exc = spark.createDataFrame([("MAT-001", "HIGH"), ("MAT-002", "CRITICAL"), ("MAT-002", "CRITICAL")],
                                "rule_id string, severity string")
    counts = quality.rule_counts(exc, rules.DEFAULT_RULES)
    assert counts.count() == 13
    card = {r.domain: (r.critical, r.high, r.medium, r.total)
            for r in quality.scorecard(counts).collect()}
    assert card == {"Material": (2, 1, 0, 3), "BOM": (0, 0, 0, 0), "Supplier": (0, 0, 0, 0),
                    "Inventory": (0, 0, 0, 0), "TOTAL": (2, 1, 0, 3)}


def _otd_inputs(spark):
    heads = spark.createDataFrame([
        (1, "S1", dt.date(2024, 1, 1), "US01", "USD", "OPEN"),
        (2, "S1", dt.date(2024, 1, 1), "US01", "USD", "CANCELLED"),
        (3, "S2", dt.date(2024, 1, 1), "US01", "USD", None),
        (4, "S3", dt.date(2024, 1, 1), "US01", "USD", "closed"),
        (5, "S4", dt.date(2024, 1, 1), "US01", "USD", "OPEN"),
    ], TABLE_SCHEMAS["purchase_order_header"])
    d = dt.date(2024, 2, 1)
    late, early = dt.date(2024, 2, 2), dt.date(2024, 1, 31)

    def line(po, n, actual):
        return (po, n, "M", 1, 1, Decimal("1.00"), d, actual, "EA")
    lines = spark.createDataFrame(
        [line(1, 10, early), line(1, 20, late), line(1, 30, None), line(2, 10, early),
         line(2, 20, early), line(2, 30, early),
         line(3, 10, d), line(3, 20, late), line(3, 30, late),
         line(4, 10, None), line(4, 20, None), line(4, 30, None),
         line(5, 10, early), line(5, 20, early)], TABLE_SCHEMAS["purchase_order_line"])
    sups = spark.createDataFrame(
        [(s, f"Name {s}", None, "US", None, None, "USD", "LOW", "Y", "N", "Y", None)
         for s in ("S1", "S2", "S3", "S4")], TABLE_SCHEMAS["supplier_master"])
    return heads, lines, sups


def test_otd_follows_the_formula_and_ranks_nulls_first(spark):
    heads, lines, sups = _otd_inputs(spark)
    got = {r.supplier_id: (r.total_po_lines, r.on_time_lines, r.not_delivered, r.otd_pct,
                           r.otd_rank_worst_first)
           for r in delivery.supplier_otd(heads, lines, sups).collect()}
    assert got == {"S1": (3, 1, 1, Decimal("50.0"), 3),
                   "S2": (3, 1, 0, Decimal("33.3"), 2),
                   "S3": (3, 0, 3, None, 1)}
    ref = {r.supplier_id: (r.not_delivered, r.otd_pct, r.otd_rank_worst_first)
           for r in delivery.supplier_otd(heads, lines, sups, undelivered_as_late=True).collect()}
    assert ref == {"S1": (0, Decimal("33.3"), 2), "S2": (0, Decimal("33.3"), 2),
                   "S3": (0, Decimal("0.0"), 1)}


def _std(spark, rows):
    raw = spark.createDataFrame(rows, TABLE_SCHEMAS["material_master"])
    return standardize.standardize_materials(raw, TS)


def test_upsert_is_idempotent_and_keeps_unchanged_rows(spark):
    v1 = [material("M1", desc="old", changed=dt.date(2021, 1, 1)),
          material("M2", changed=dt.date(2021, 1, 1))]
    v2 = v1 + [material("M1", desc="new", changed=dt.date(2022, 1, 1)),
               material("M3", changed=dt.date(2022, 1, 1))]
    first = history.merge_latest(None, _std(spark, v1))
    later_ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    second = history.merge_latest(first, standardize.standardize_materials(
        spark.createDataFrame(v2, TABLE_SCHEMAS["material_master"]), later_ts))
    rows = {r.mat_id: (r.description, r.load_ts.year) for r in second.collect()}
    assert rows == {"M1": ("new", 2026), "M2": ("d", 2025), "M3": ("d", 2026)}
    again = history.merge_latest(second, _std(spark, v2))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))
    older = history.merge_latest(second, _std(spark, v1))
    assert sorted(map(tuple, older.collect())) == sorted(map(tuple, second.collect()))


def test_scd2_merges_unchanged_versions_without_gaps(spark):
    rows = [material("M1", desc="a", changed=dt.date(2020, 1, 1)),
            material("M1", desc="a", changed=dt.date(2020, 6, 1)),   # no change: merged
            material("M1", desc="b", changed=dt.date(2021, 1, 1)),
            material("M1", desc="b", changed=dt.date(2021, 1, 1)),   # exact repeat
            material("M2", desc=None, changed=dt.date(2020, 1, 1))]
    raw = spark.createDataFrame(rows, TABLE_SCHEMAS["material_master"])
    got = sorted((r.material_id, r.effective_from, r.effective_to, r.is_current, r.description)
                 for r in history.scd2_history(raw).collect())
    assert got == [("M1", dt.date(2020, 1, 1), dt.date(2020, 12, 31), False, "a"),
                   ("M1", dt.date(2021, 1, 1), dt.date(9999, 12, 31), True, "b"),
                   ("M2", dt.date(2020, 1, 1), dt.date(9999, 12, 31), True, None)]


def test_record_hash_tells_null_from_empty(spark):
    std = _std(spark, [material("M1", desc=None), material("M1", desc=""),
                       material("M1", desc=None)])
    hashes = [r.record_hash for r in std.collect()]
    assert hashes[0] == hashes[2] != hashes[1]
    assert std.filter(F.length("record_hash") != 64).count() == 0


def test_sql_rules_from_configuration(spark):
    config = """[{"rule_id": "MAT-900", "rule_name": "Cost without unit", "severity": "MEDIUM",
                  "domain": "Material", "business_impact": "Costs cannot be compared.",
                  "reads": ["material_master"],
                  "sql": "SELECT material_id AS entity_id, concat('Cost: ', standard_cost_usd) AS detail FROM {material_master} WHERE uom IS NULL AND standard_cost_usd IS NOT NULL"}]"""
    loaded = quality.sql_rules_from_json(config)
    mats = spark.createDataFrame([material("M1", uom=None, cost="2.50"), material("M2"),
                                  material("M3", uom=None, cost=None)],
                                 TABLE_SCHEMAS["material_master"])
    exc = quality.run_rules({"material_master": mats}, AS_OF, [*loaded, rules.MAT_002])
    got = sorted((r.rule_id, r.entity_id, r.detail, r.domain) for r in exc.collect())
    assert got == [("MAT-002", "M1", "UOM value: ", "Material"),
                   ("MAT-002", "M3", "UOM value: ", "Material"),
                   ("MAT-900", "M1", "Cost: 2.50", "Material")]
    counts = {r.rule_id: r.violations for r in quality.rule_counts(exc, [*loaded, rules.MAT_002])
              .collect()}
    assert counts == {"MAT-900": 1, "MAT-002": 2}
    with pytest.raises(ValueError):
        quality.sql_rules_from_json('[{"rule_id": "X", "severity": "LOW"}]')
