"""BOM explosion semantics on small hand-built structures."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mdengine.operators import bom
from mdengine.sources.tables import TABLE_SCHEMAS

AS_OF = dt.date(2024, 12, 31)
OPEN = dt.date(9999, 12, 31)


def header(spark, rows):
    full = [(b, p, "1", vf, vt, st, "US01", Decimal("1.000"), "EA") for b, p, vf, vt, st in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["bom_header"])


def items(spark, rows):
    full = [(b, n, c, None if q is None else Decimal(q), "EA",
             None if s is None else Decimal(s), ph, None, None)
            for b, n, c, q, s, ph in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["bom_item"])


def materials(spark, rows):
    full = [(m, "ROH", d, "EA", st, 1, 1, 1, 1, None if c is None else Decimal(c), "E", "P1",
             "N", "US", "", dt.date(2020, 1, 1), dt.date(2020, 1, 1)) for m, d, st, c in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["material_master"])


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def diamond(spark):
    # A -> B (2), A -> C (3), B -> D (5), C -> D (7): D is reached twice.
    h = header(spark, [("B1", "A", dt.date(2020, 1, 1), OPEN, "ACTIVE"),
                       ("B2", "B", dt.date(2020, 1, 1), OPEN, "ACTIVE"),
                       ("B3", "C", dt.date(2020, 1, 1), OPEN, "ACTIVE")])
    i = items(spark, [("B1", 10, "B", "2.000", None, "N"), ("B1", 20, "C", "3.000", None, "N"),
                      ("B2", 10, "D", "5.000", "0.100", "Y"), ("B3", 10, "D", "7.000", None, "N")])
    return h, i


def test_every_parent_is_a_root_and_paths_are_not_merged(spark, diamond):
    h, i = diamond
    paths = bom.explode(bom.effective_edges(h, i, AS_OF), 5)
    got = rows_of(paths, "root_material", "bom_level", "component_material", "extended_qty")
    assert got == [
        ("A", 1, "B", Decimal("2.000000")), ("A", 1, "C", Decimal("3.000000")),
        ("A", 2, "D", Decimal("10.000000")), ("A", 2, "D", Decimal("21.000000")),
        ("B", 1, "D", Decimal("5.000000")), ("C", 1, "D", Decimal("7.000000")),
    ]


def test_rollup_counts_rows_and_sums_every_level(spark, diamond):
    h, i = diamond
    m = materials(spark, [("B", "b", "ACTIVE", "1.00"), ("C", "c", "OBSOLETE", None),
                          ("D", "d", "BLOCKED", "0.50")])
    costed = bom.cost_paths(bom.explode(bom.effective_edges(h, i, AS_OF), 5), m)
    roll = {r.root_material: r for r in bom.cost_rollup(costed).collect()}
    a = roll["A"]
    # 2*1.00 + 3*0 (null cost) + 10*0.50 + 21*0.50
    assert a.total_bom_cost_usd == Decimal("17.50")
    assert (a.total_components, a.max_depth) == (3, 2)
    assert (a.obsolete_components, a.blocked_components, a.phantom_components) == (1, 2, 1)
    leaf = {r.root_material: (r.leaf_rows, r.leaf_cost_usd) for r in bom.leaf_cost_rollup(
        bom.cost_paths(bom.explode(bom.effective_edges(h, i, AS_OF), 5, keep_flag=True), m)
    ).collect()}
    assert leaf["A"] == (2, Decimal("15.50"))


def test_impact_lists_distinct_roots_sorted(spark, diamond):
    h, i = diamond
    m = materials(spark, [("D", "d", "BLOCKED", "1.00")])
    costed = bom.cost_paths(bom.explode(bom.effective_edges(h, i, AS_OF), 5), m)
    got = [tuple(r) for r in bom.impact(costed).collect()]
    assert got == [("D", "d", "BLOCKED", 3, "A,B,C")]


def test_cycle_repeats_until_depth_limit(spark):
    h = header(spark, [("B1", "X", dt.date(2020, 1, 1), OPEN, "ACTIVE"),
                       ("B2", "Y", dt.date(2020, 1, 1), OPEN, "ACTIVE")])
    i = items(spark, [("B1", 10, "Y", "2.000", None, "N"), ("B2", 10, "X", "1.500", None, "N")])
    paths = bom.explode(bom.effective_edges(h, i, AS_OF), 5)
    x_paths = rows_of(paths.filter("root_material = 'X'"), "bom_level", "component_material",
                      "extended_qty")
    assert x_paths == [(1, "Y", Decimal("2.000000")), (2, "X", Decimal("3.000000")),
                       (3, "Y", Decimal("6.000000")), (4, "X", Decimal("9.000000")),
                       (5, "Y", Decimal("18.000000"))]
    cycles = {r.material_id: (r.shortest_cycle_level, r.cycle_paths)
              for r in bom.cycle_report(paths).collect()}
    assert cycles == {"X": (2, 2), "Y": (2, 2)}
    flagged = bom.explode(bom.effective_edges(h, i, AS_OF), 5, keep_flag=True)
    cut = {r.root_material: (r.cut_paths, r.cut_components)
           for r in bom.truncation_report(flagged, 5).collect()}
    assert cut == {"X": (1, 1), "Y": (1, 1)}
    unbounded = bom.explode_unbounded(bom.effective_edges(h, i, AS_OF))
    assert rows_of(unbounded, "root_material", "bom_level", "path") == [
        ("X", 1, ["X", "Y"]), ("Y", 1, ["Y", "X"])]


def test_effective_dates_status_and_repeats(spark):
    h = header(spark, [
        ("B1", "P", dt.date(2024, 12, 31), dt.date(2024, 12, 31), "ACTIVE"),  # bounds included
        ("B2", "Q", dt.date(2025, 1, 1), OPEN, "ACTIVE"),                     # starts later
        ("B3", "R", dt.date(2020, 1, 1), dt.date(2019, 1, 1), "ACTIVE"),      # inverted
        ("B4", "S", dt.date(2020, 1, 1), OPEN, "active"),                     # case matters
        ("B5", "T", dt.date(2020, 1, 1), OPEN, "ACTIVE"),
        ("B5", "T", dt.date(2020, 1, 1), OPEN, "ACTIVE"),                     # repeated header
    ])
    i = items(spark, [(b, 10, "C", "1.000", None, "N") for b in ("B1", "B2", "B3", "B4", "B5")]
              + [("B5", 20, "D", None, None, "N")])
    edges = bom.effective_edges(h, i, AS_OF)
    assert rows_of(edges, "parent_material", "component_material") == [
        ("P", "C"), ("T", "C"), ("T", "C"), ("T", "D"), ("T", "D")]
    m = materials(spark, [("D", "d", "ACTIVE", "2.00")])
    costed = bom.cost_paths(bom.explode(edges, 5), m).filter("component_material = 'D'")
    assert [(r.extended_qty, r.extended_cost_usd) for r in costed.collect()] == [(None, None)] * 2


def test_quantities_round_half_up_each_level(spark):
    h = header(spark, [("B1", "A", dt.date(2020, 1, 1), OPEN, "ACTIVE"),
                       ("B2", "B", dt.date(2020, 1, 1), OPEN, "ACTIVE"),
                       ("B3", "C", dt.date(2020, 1, 1), OPEN, "ACTIVE")])
    i = items(spark, [("B1", 10, "B", "0.333", None, "N"), ("B2", 10, "C", "0.333", None, "N"),
                      ("B3", 10, "D", "0.005", None, "N")])
    paths = bom.explode(bom.effective_edges(h, i, AS_OF), 5).filter("root_material = 'A'")
    got = rows_of(paths, "bom_level", "extended_qty")
    # 0.333 * 0.333 = 0.110889; * 0.005 = 0.000554445 -> 0.000554
    assert got == [(1, Decimal("0.333000")), (2, Decimal("0.110889")), (3, Decimal("0.000554"))]
    m = materials(spark, [("D", "d", "ACTIVE", "9.00")])
    costed = bom.cost_paths(paths, m).filter("component_material = 'D'").first()
    assert costed.extended_qty == Decimal("0.0006")
    assert costed.extended_cost_usd == Decimal("0.00")


def test_depth_limit_and_scrap(spark, diamond):
    h, i = diamond
    one = bom.explode(bom.effective_edges(h, i, AS_OF), 1)
    assert one.agg(F.max("bom_level")).first()[0] == 1
    scrap = bom.explode(bom.scrap_edges(h, i, AS_OF), 5).filter("root_material = 'A'")
    # B -> D carries 10% scrap: 2 * 5.5 = 11.0
    assert Decimal("11.000000") in [r.extended_qty for r in scrap.collect()]


def test_shallower_explosion_is_a_prefix(spark, small_dir):
    from mdengine.sources.tables import read_table
    edges = bom.effective_edges(read_table(spark, small_dir, "bom_header"),
                                read_table(spark, small_dir, "bom_item"), AS_OF)
    plain = bom.explode(edges, 5)
    cut = bom.explode(edges, 2)
    assert sorted(map(tuple, plain.filter("bom_level <= 2").collect())) == \
        sorted(map(tuple, cut.collect()))


def test_stacked_diamonds_stay_few_rows(spark):
    # Every assembly holds two others that hold the next one: the paths double with each level.
    made = [(f"{side}{i}", below) for i in range(1, 21) for side, below in (("L", f"T{i + 1}"), ("R", f"T{i + 1}"))]
    made += [(f"T{i}", f"{side}{i}") for i in range(1, 21) for side in "LR"]
    h = header(spark, [(f"B{p}", p, dt.date(2020, 1, 1), OPEN, "ACTIVE") for p in {p for p, _ in made}])
    i = items(spark, [(f"B{p}", n, c, "1.000", None, "N") for n, (p, c) in enumerate(made)])
    merged = bom.merged_paths(bom.effective_edges(h, i, AS_OF), max_depth=40)
    from_top = merged.filter("root_material = 'T1'").collect()
    assert len(from_top) == 60
    assert {r.paths for r in from_top if r.component_material == "T21"} == {2 ** 20}
    costed = bom.cost_merged_paths(merged, materials(spark, [("T21", "end", "OBSOLETE", "0.01")]))
    top = bom.cost_rollup(costed).filter("root_material = 'T1'").first()
    assert (top.total_components, top.max_depth, top.total_bom_cost_usd, top.obsolete_components) == (
        60, 40, Decimal("10485.76"), 2 ** 20)


def test_the_walk_up_follows_a_pair_once_and_stops_early(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "A"), ("B", "X"), ("TOP", "A")], "parent_material string, component_material string")
    starts = spark.createDataFrame([("supplier", "X"), ("other", "TOP")], "origin string, material string")
    found = rows_of(bom.containing_roots(starts, edges, 50), "origin", "root_material")
    assert found == [("supplier", "A"), ("supplier", "B"), ("supplier", "TOP")]
