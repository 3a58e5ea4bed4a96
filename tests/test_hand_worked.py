"""Small cases with results worked out by hand.  All records are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mdengine import queries as q
from mdengine.operators import bom, graph, history, inventory, quality, rules
from mdengine.sources.tables import TABLE_SCHEMAS, coerce_types, read_table
from mdengine.streaming import definition_key

DAY = dt.date(2024, 12, 31)


def table(spark, name, *rows):
    """Rows of a raw table; columns that are not given are null."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def folder(spark, scratch, **tables):
    path = tempfile.mkdtemp(prefix="hand-", dir=scratch)
    for name in TABLE_SCHEMAS:
        table(spark, name, *tables.get(name, [])).write.parquet(f"{path}/{name}.parquet")
    return path


def material(number, changed=dt.date(2023, 1, 1), created=dt.date(2020, 1, 1), **more):
    return {"material_id": number, "material_type": "ROH", "lifecycle_status": "ACTIVE", "created_date": created,
            "last_changed_date": changed, "description": "part", "uom": "EA", "lead_time_days": 5,
            "mrp_controller": "P1", "lot_size": 1, "standard_cost_usd": Decimal("2.00"), **more}


def test_new_files_are_seen_by_the_next_read(spark, scratch):
    path = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    rows = table(spark, "plant_material_view", {"material_id": "M", "plant": "P", "plant_status": "ACTIVE"})
    rows.write.parquet(f"{path}/plant_material_view.parquet/year=2024/month=1")
    assert read_table(spark, path, "plant_material_view").count() == 1
    rows.write.parquet(f"{path}/plant_material_view.parquet/year=2024/month=2")
    assert read_table(spark, path, "plant_material_view").count() == 2


def test_dates_are_read_in_full_or_not_at_all(spark):
    schema = TABLE_SCHEMAS["purchase_order_header"]
    cells = spark.createDataFrame([tuple(v if f.name == "po_date" else "1" for f in schema.fields)
                                   for v in ("2024-06-01", "2024-06", "2024", "", "2024-13-01", None)],
                                  ", ".join(f"{f.name} string" for f in schema.fields))
    assert [r.po_date for r in coerce_types(cells, schema).collect()] == [dt.date(2024, 6, 1)] + [None] * 5


def test_landing_keeps_columns_that_are_not_declared(spark, scratch):
    data = folder(spark, scratch)
    extra = table(spark, "inventory_balance", {"material_id": "M"}).withColumn("note", F.lit("kept"))
    extra.write.mode("overwrite").parquet(f"{data}/inventory_balance.parquet")
    counts = {r.table_name: r.row_count for r in q.raw_zone_ingest(spark, data).collect()}
    assert counts["inventory_balance"] == 1
    landed = q.scoped_dir(spark, "raw_zone", data) + "/inventory_balance"
    assert spark.read.parquet(landed).first().note == "kept"


def test_curated_tables_are_written_and_replaced(spark, scratch):
    data = folder(spark, scratch, material_master=[material("M1"), material("M2")],
                  supplier_master=[{"supplier_id": "S1", "supplier_name": "A", "country": "US"}])
    for _ in range(2):
        assert q.curate_materials(spark, data).count() == 2
        assert q.supplier_golden_records(spark, data).count() == 1
    out = q.scoped_dir(spark, "curate_materials", data) + "/materials"
    assert spark.read.parquet(out).count() == 2
    assert spark.read.option("header", True).csv(out + "_csv").count() == 2


def test_upsert_takes_the_latest_version(spark, scratch):
    old, new = material("M1"), material("M1", dt.date(2024, 6, 1), lead_time_days=9)
    data = folder(spark, scratch, material_master=[old, new, new])
    for _ in range(2):
        assert [(r.mat_id, r.last_changed_date) for r in q.curated_material_upsert(spark, data).collect()] == [
            ("M1", dt.date(2024, 6, 1))]
    versions = q.storage.committed_versions(spark, q.scoped_dir(spark, "curated_material_upsert", data))
    assert len(versions) == 1


def test_material_versions_of_an_earlier_day(spark):
    rows = [material("A", dt.date(2022, 1, 1)), material("A", dt.date(2023, 5, 1)), material("A", dt.date(2024, 5, 1)),
            material("B", dt.date(2024, 2, 1)), material("B", dt.date(2024, 3, 1)),
            material("C", dt.date(2024, 2, 1), dt.date(2024, 2, 1))]
    got = history.versions_as_of(table(spark, "material_master", *rows), dt.date(2023, 12, 31)).collect()
    assert {(r.material_id, r.last_changed_date) for r in got} == {
        ("A", dt.date(2023, 5, 1)), ("B", dt.date(2024, 2, 1))}


def test_new_and_resolved_violations(spark, scratch):
    fixed = [material("A", description=" "), material("A", dt.date(2024, 5, 1))]
    broken = [material("B"), material("B", dt.date(2024, 5, 1), description=None)]
    late = [material("C", dt.date(2024, 5, 1))]
    items = [{"bom_number": "1", "item_number": 10, "component_material": "C"}]
    data = folder(spark, scratch, material_master=fixed + broken + late, bom_item=items)
    rows = q.dq_period_over_period(spark, data).collect()
    by_rule = {r.rule_id: r for r in rows if r.level == "rule"}
    blank = by_rule["MAT-001"]
    assert (blank.previous_violations, blank.current_violations) == (1, 1)
    assert (blank.new_violations, blank.resolved_violations) == (1, 1)
    assert by_rule["BOM-002"].previous_violations == 0
    cells = {(r.domain, r.severity): r.current_violations for r in rows if r.level == "scorecard"}
    assert sum(cells.values()) == sum(r.current_violations for r in by_rule.values())


def edges(spark, *rows):
    return spark.createDataFrame(
        [("B", a, b, 10, Decimal(n), phantom, None, None) for a, b, n, phantom in rows],
        "bom_number string, parent_material string, component_material string, item_number int, "
        "quantity decimal(13,3), is_phantom string, item_valid_from date, item_valid_to date")


def test_phantoms_pass_their_components_on(spark):
    rows = [("A", "P", 2, "Y"), ("P", "Q", 3, "Y"), ("Q", "R", 5, "N"), ("P", "S", 7, "Y"), ("A", "T", 1, None)]
    got = bom.explode_through_phantoms(edges(spark, *rows)).filter("root_material = 'A'").collect()
    assert Counter((r.bom_level, r.parent_material, r.component_material, int(r.extended_qty)) for r in got) == Counter(
        [(1, "A", "R", 30), (1, "A", "S", 14), (1, "A", "T", 1)])


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_without_phantoms_nothing_changes(spark, depth):
    plain = edges(spark, ("A", "B", 2, "N"), ("B", "C", 3, "N"), ("C", "A", 1, "N"), ("A", "B", 2, "N"))
    through = bom.explode_through_phantoms(plain, depth)
    assert Counter(map(tuple, through.collect())) == Counter(
        map(tuple, bom.explode(plain, depth).select(*through.columns).collect()))


def test_where_used_equals_the_explosions(spark, odd_dir):
    materials = read_table(spark, odd_dir, "material_master")
    lines = q._edges(spark, odd_dir)
    costed = bom.cost_paths(bom.explode(lines, 5), materials)
    roots = bom.where_used(lines, materials, 5)
    want = sorted(map(str, bom.impact(costed).collect()))
    assert sorted(map(str, bom.impact(roots).collect())) == want and want
    assert list(map(str, bom.top_impact_of_roots(roots, 5).sort("impact_rank").collect())) == list(
        map(str, bom.top_impact(bom.impact(costed), 5).sort("impact_rank").collect()))


def test_stock_is_revalued_once_per_row(spark):
    row = {"material_id": "M", "plant": "P", "qty_on_hand": Decimal(3), "unit_value_usd": Decimal("1.50"),
           "total_value_usd": Decimal("5.00"), "last_movement_date": DAY}
    stock = table(spark, "inventory_balance", row, row, {**row, "material_id": "X", "total_value_usd": None})
    materials = table(spark, "material_master", material("M"), material("M", dt.date(2024, 1, 1), standard_cost_usd=Decimal(4)))
    got = {r.lifecycle_status: tuple(r)[3:] for r in inventory.revalue_stock(stock, materials, DAY).collect()}
    assert got == {"ACTIVE": (2, Decimal("10.00"), Decimal("9.00"), Decimal("24.00"), 0),
                   None: (1, Decimal("0.00"), Decimal("4.50"), Decimal("0.00"), 1)}


def test_long_chains_settle_in_few_rounds(spark, monkeypatch):
    rounds = []
    counted = graph.materialize_counted
    monkeypatch.setattr(graph, "materialize_counted", lambda *a: rounds.append(1) or counted(*a))
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = graph.components(chain)
    assert found.count() == 1001 and found.filter("component != 0").count() == 0
    assert len(rounds) < 20


def test_a_changed_rule_or_day_starts_a_new_stream():
    assert definition_key(as_of=DAY) != definition_key(as_of=dt.date(2025, 1, 1))
    rule = next(r for r in rules.DEFAULT_RULES if isinstance(r, quality.RowRule))
    other = quality.RowRule(**{**rule.__dict__, "condition": lambda as_of: F.col("uom") == "XX"})
    assert definition_key([rule], as_of=DAY) != definition_key([other], as_of=DAY)
