"""Planning, ownership, standard cost and golden material records on small
made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal


from mdengine.operators import delivery, golden_materials, ownership, standard_cost

from .test_hand_worked import DAY, material, table


def order(number, supplier="S", status="OPEN", day=dt.date(2024, 6, 1)):
    return {"po_number": number, "supplier_id": supplier, "status": status, "po_date": day}


def line(number, part="M", quantity=10, item=10, promised=dt.date(2024, 7, 1), price="2.00", actual=None):
    return {"po_number": number, "line_number": item, "material_id": part, "quantity_ordered": quantity,
            "promised_delivery_date": promised, "unit_price_usd": price and Decimal(price), "actual_delivery_date": actual}


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_lines_in_full_and_on_time(spark):
    early, late = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    heads = table(spark, "purchase_order_header", order(1), order(1), order(2, "T", status="CANCELLED"), order(3, "U"))
    lines = table(spark, "purchase_order_line", *[line(1, item=i) for i in (10, 20, 30, 40, 50)], line(1), line(2), line(3))
    goods = table(spark, "goods_receipt", *[
        dict(zip(("receipt_number", "po_number", "line_number", "movement_type", "quantity", "posting_date"), r)) for r in [
            (1, 1, 10, "101", 6, early), (2, 1, 10, "101", 4, early), (2, 1, 10, "101", 4, early),
            (3, 1, 20, "101", 6, early), (4, 1, 20, "101", 4, late),
            (5, 1, 30, "101", 10, early), (6, 1, 30, "102", 1, late),
            (7, 1, 40, "101", 10, early), (8, 1, 40, "102", 10, early), (9, 1, 40, "101", None, early),
            (10, 1, 50, "101", 10, None)]])
    got = delivery.in_full_on_time(heads, lines, goods)
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        ("S", 5, 1, 2, 1, 1, Decimal("25.0")), ("U", 1, 0, 0, 0, 1, None)]


def test_owners_are_followed_to_the_end_of_any_chain_or_circle(spark):
    rng = random.Random(3)
    owner = {f"L{i:03}": f"L{i + 1:03}" for i in range(150)}
    owner |= {f"R{i}": f"R{(i + 1) % 7}" for i in range(7)} | {"A-IN": "R3", "SELF": "SELF", "EMPTY": "", "NULL": None}
    owner |= {f"N{i}": f"N{rng.randrange(60)}" for i in range(45)}

    def group(company):
        seen = []
        while owner.get(company):
            if company in seen:
                return min(seen[seen.index(company):])
            seen.append(company)
            company = owner[company]
        return company
    listed = [*owner.items(), *list(owner.items())[:20]]
    companies = spark.createDataFrame([(c, p, None) for c, p in listed],
                                      "company_id string, parent_company_id string, company_name string")
    got = {r.company_id: r.group_id for r in ownership.ultimate_owners(companies).collect()}
    assert got == {c: group(c) for c, p in owner.items() if p}
    assert ownership.ultimate_owners(companies.limit(0)).count() == 0


def owners(spark, **parents):
    return table(spark, "supplier_ownership", *[{"company_id": c, "parent_company_id": p} for c, p in parents.items()])


def test_spend_per_group(spark):
    heads = table(spark, "purchase_order_header", order(1, "A"), order(1, "A"), order(2, "B"), order(3, "C"),
                  order(4, "A", status="CANCELLED"))
    lines = table(spark, "purchase_order_line", line(1), line(1), line(1, quantity=11), line(2, price=None), line(3), line(4))
    got = ownership.group_spend(owners(spark, A="G", B="G"), heads, lines)
    assert rows(got, "group_id", "suppliers", "order_lines", "spend_usd") == [
        ("C", 1, 1, Decimal("20.00")), ("G", 2, 3, Decimal("42.00"))]


def test_clusters_against_ownership(spark):
    clusters = spark.createDataFrame(
        [(s, c, n) for c, members in {"A": "AB", "C": "CD", "E": "EF", "H": "H", "I": "IJ"}.items()
         for s, n in ((m, len(members)) for m in members)], "supplier_id string, cluster_id string, cluster_size long")
    got = ownership.check_clusters(clusters, owners(spark, A="G", B="G", C="G", D="K", E="G", H="G"))
    assert rows(got, "cluster_id", "owned_members", "groups", "verdict") == [
        ("A", 2, 1, "CONFIRMED"), ("C", 2, 2, "CONTRADICTED"), ("E", 1, 1, "UNKNOWN"), ("I", 0, 0, "UNKNOWN")]


def test_standard_cost_is_built_from_the_bottom(spark):
    def head(number, parent, usage="1", start=dt.date(2020, 1, 1), status="ACTIVE"):
        return {"bom_number": number, "parent_material": parent, "bom_usage": usage, "bom_status": status,
                "valid_from": start, "valid_to": dt.date(9999, 12, 31)}

    def part(number, item, component, quantity):
        return {"bom_number": number, "item_number": item, "component_material": component,
                "quantity": quantity and Decimal(quantity)}
    heads = table(spark, "bom_header", head("B1", "TOP"), head("B1", "TOP"), head("B0", "TOP", usage="3"),
                  head("A0", "TOP", start=dt.date(2019, 1, 1)), head("B2", "SUB"), head("B3", "LOOP"), head("B4", "ABOVE"),
                  head("B5", "RAW"), head("B6", "SUB", usage="0", status="BLOCKED"))
    items = table(spark, "bom_item", part("B1", 10, "SUB", "2"), part("B1", 10, "SUB", "2"), part("B1", 20, "RAW", "1.5"),
                  part("B0", 10, "RAW", "9"), part("A0", 10, "RAW", "9"), part("B2", 10, "RAW", "3"), part("B2", 20, "RAW", None),
                  part("B2", 30, "UNKNOWN", "4"), part("B3", 10, "LOOP", "1"), part("B4", 10, "LOOP", "1"),
                  part("B4", 20, "RAW", "1"), part("B6", 10, "RAW", "7"))
    mats = table(spark, "material_master", material("RAW"), material("TOP", standard_cost_usd=Decimal("30.00")),
                 material("RAW", changed=dt.date(2020, 1, 1), standard_cost_usd=Decimal("9.00")),
                 material("SUB", standard_cost_usd=Decimal("0.00")))
    got = standard_cost.standard_costs(heads, items, mats, DAY).collect()
    assert {r.material_id: (r.bom_number, r.levels, r.built_cost_usd, r.cost_ratio) for r in got} == {
        "TOP": ("B1", 2, 15.0, 0.5), "SUB": ("B2", 1, 6.0, None), "LOOP": ("B3", None, None, None),
        "ABOVE": ("B4", None, None, None)}


def test_golden_materials_take_the_newest_known_values(spark):
    mats = table(spark, "material_master", material("M1", uom="KG", description=" "), material("M1", uom="KG", description=" "))
    other = lambda system, part, key, **more: {"source_system": system, "part_number": part, "erp_material_id": key, **more}
    new = dt.date(2024, 1, 1)
    others = table(spark, "source_material",
                   other("PLM", "P1", " m1 ", title="bolt", unit=" pc ", state="On Hold", modified_on=new),
                   other("ERP_EU", "E1", "M1", title="Bolt", unit="??", state="odd", modified_on=new,
                         unit_cost_usd=Decimal("1.00")),
                   other("ERP_EU", "E2", "M1", unit_cost_usd=Decimal("7.00")),
                   other("PLM", "P2", "  ", title="lost"), other("PLM", "P3", None), other("PLM", "P4", "M2"))
    records = golden_materials.conform_records(mats, others)
    got = {r.mat_id: tuple(r)[1:] for r in golden_materials.golden_records(records).collect()}
    assert got == {"M1": ("Bolt", "PC", "BLOCKED", Decimal("1.00"), 3), "M2": (None, None, None, None, 1)}
    assert rows(golden_materials.quarantined(records), "part_number") == [("P2",), ("P3",)]
    assert rows(golden_materials.cross_reference(records), "mat_id", "source_system", "part_number") == [
        ("M1", "ERP_EU", "E1"), ("M1", "ERP_EU", "E2"), ("M1", "ERP_MAIN", "M1"), ("M1", "PLM", "P1"), ("M2", "PLM", "P4")]
