"""Merging suppliers and archiving materials on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mdengine.operators import archiving, supplier_merge

from .test_hand_worked import DAY, material, table
from .test_planning_ownership import line, order, rows


def test_oldest_supplier_survives_and_takes_the_orders(spark):
    sup = lambda id_, created, tax=None, terms=None: {
        "supplier_id": id_, "created_date": created, "tax_id": tax, "payment_terms": terms}
    sups = table(spark, "supplier_master", sup("A", None, "T1", "N30"), sup("B", dt.date(2020, 1, 1), "  "),
                 sup("B", dt.date(2020, 1, 1), "  "), sup("C", dt.date(2021, 1, 1), "T2"), sup("X", DAY), sup("Y", DAY), sup("Z", DAY))
    clusters = spark.createDataFrame([("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("X", "X", 2), ("Y", "X", 2), ("Z", "Z", 1)],
                                     "supplier_id string, cluster_id string, cluster_size long")
    checked = spark.createDataFrame([("A", "UNKNOWN"), ("X", "CONTRADICTED")], "cluster_id string, verdict string")
    orders = table(spark, "purchase_order_header", order(1, "A"), order(1, "A"), order(2, "B"), order(3, "C", status="CANCELLED"),
                   order(4, "X"))
    survivors = supplier_merge.surviving_records(sups, clusters, checked)
    merged = supplier_merge.cross_reference(clusters, survivors)
    assert rows(merged, "supplier_id", "survivor_id") == [("A", "B"), ("C", "B")]
    assert [tuple(r) for r in supplier_merge.merge_report(survivors, merged, orders).collect()] == [("B", 2, "T2", "N30", 2)]
    moved = supplier_merge.moved_orders(orders, merged)
    assert moved.columns == orders.columns
    assert rows(moved, "po_number", "supplier_id") == [(1, "B"), (1, "B"), (2, "B"), (3, "B"), (4, "X")]
    left = supplier_merge.merged_suppliers(sups, survivors, merged)
    assert sorted((r.supplier_id, r.tax_id or "") for r in left.collect()) == [
        ("B", "T2"), ("B", "T2"), ("X", ""), ("Y", ""), ("Z", "")]


def test_retired_materials_stay_while_something_needs_them(spark):
    old = lambda id_: material(id_, lifecycle_status="OBSOLETE")
    mats = table(spark, "material_master", material("LIVE", lifecycle_status="ACTIVE"), *map(old, (
        "IN_LIVE", "DEEP", "IN_UNKNOWN", "STOCKED", "ORDERED", "RING1", "RING2", "ALONE", "OLD_BOM")))
    bom = lambda parent, status="ACTIVE": {"bom_number": parent, "parent_material": parent, "bom_status": status,
                                           "valid_from": dt.date(2020, 1, 1), "valid_to": dt.date(2030, 1, 1)}
    header = table(spark, "bom_header", *map(bom, ("LIVE", "IN_LIVE", "UNKNOWN", "RING1", "RING2")), bom("STOCKED", "INACTIVE"))
    item = table(spark, "bom_item", *[{"bom_number": a, "component_material": b} for a, b in (
        ("LIVE", "IN_LIVE"), ("IN_LIVE", "DEEP"), ("UNKNOWN", "IN_UNKNOWN"), ("RING1", "RING2"), ("RING2", "RING1"),
        ("STOCKED", "OLD_BOM"))])
    stock = table(spark, "inventory_balance", {"material_id": "STOCKED", "qty_on_hand": Decimal("1.00")},
                  {"material_id": "ALONE", "qty_on_hand": Decimal("0.00")}, {"material_id": "ALONE"})
    got = archiving.archivable_materials(mats, header, item, stock, table(spark, "purchase_order_header", order(1)),
                                         table(spark, "purchase_order_line", line(1, "ORDERED")), DAY)
    assert rows(got, "material_id") == [("ALONE",), ("OLD_BOM",), ("RING1",), ("RING2",)]
