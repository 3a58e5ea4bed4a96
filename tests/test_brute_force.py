"""Reports without exact reference SQL, checked against brute-force versions,
tolerances and laws on the small and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from mdengine import queries as q
from mdengine.operators import bom, rules

from .oracle import duck


def test_unbounded_explosion_matches_depth_first_search(spark, odd_dir):
    edges = [(r.parent_material, r.component_material)
             for r in q.bom_effective_edges(spark, odd_dir).collect()]
    children: dict[str, list[str]] = {}
    for p, c in edges:
        children.setdefault(p, []).append(c)
    want = Counter()

    def walk(path):
        want[tuple(path)] += 1
        for c in children.get(path[-1], []):
            if c not in path:
                walk(path + [c])

    for p, c in edges:
        walk([p, c])
    got = Counter(tuple(r.path) for r in q.bom_explode_unbounded(spark, odd_dir).collect())
    assert got == want
    rows = q.bom_explode_unbounded(spark, odd_dir)
    assert rows.filter(F.col("bom_level") != F.size("path") - 1).count() == 0


def test_where_used_estimates_within_five_percent(spark, odd_dir):
    exact = duck(odd_dir).sql(f"""
        SELECT component_material, count(DISTINCT root_material) AS n
        FROM ({bom.EXPLODE_SQL}) p WHERE component_material IS NOT NULL
        GROUP BY component_material""").fetchall()
    est = {r.component_material: r.approx_roots
           for r in q.bom_where_used_approx(spark, odd_dir).collect()}
    assert set(est) == {c for c, _ in exact}
    within = sum(abs(est[c] - n) <= 0.05 * n for c, n in exact)
    assert within >= 0.95 * len(exact)


def test_age_quantiles_within_one_percent_of_rank(spark, odd_dir):
    ages: dict[str, list[int]] = {}
    for r in duckdb.sql(f"""
            SELECT plant, date_diff('day', last_movement_date, DATE '2024-12-31') AS age
            FROM read_parquet('{odd_dir}/inventory_balance.parquet')
            WHERE plant IS NOT NULL AND last_movement_date IS NOT NULL""").fetchall():
        ages.setdefault(r[0], []).append(r[1])
    got = {r.plant: r for r in q.inventory_age_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(ages)
    for plant, values in ages.items():
        values.sort()
        n = len(values)
        assert got[plant].rows_aged == n
        for frac, col in ((0.5, "p50_age_days"), (0.9, "p90_age_days")):
            v = got[plant][col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (plant, frac)


def test_history_ranges_have_no_gaps_or_overlaps(spark, odd_dir):
    hist = q.material_scd2_history(spark, odd_dir).collect()
    by_mat: dict[str, list] = {}
    for r in hist:
        by_mat.setdefault(r.material_id, []).append(r)
    mats = {r[0] for r in duckdb.sql(
        f"SELECT DISTINCT material_id FROM read_parquet('{odd_dir}/material_master.parquet')"
    ).fetchall()}
    assert set(by_mat) == mats
    for versions in by_mat.values():
        versions.sort(key=lambda r: r.effective_from)
        assert versions[-1].is_current and versions[-1].effective_to == dt.date(9999, 12, 31)
        assert sum(v.is_current for v in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.effective_to == b.effective_from - dt.timedelta(days=1)
            assert (a.description, a.lifecycle_status, a.uom, a.standard_cost_usd) != \
                (b.description, b.lifecycle_status, b.uom, b.standard_cost_usd)


def test_upsert_keeps_the_latest_version_of_each_material(spark, odd_dir):
    latest = dict(duckdb.sql(f"""
        SELECT material_id, max(last_changed_date)
        FROM read_parquet('{odd_dir}/material_master.parquet') GROUP BY material_id""").fetchall())
    first = q.curated_material_upsert(spark, odd_dir)
    rows = first.collect()
    assert len(rows) == len(latest) == len({r.mat_id for r in rows})
    assert all(r.last_changed_date == latest[r.mat_id] for r in rows)
    again = q.curated_material_upsert(spark, odd_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_quality_views_agree_with_the_exception_table(spark, small_dir):
    counts = {r.rule_id: r.violations for r in q.dq_rule_counts(spark, small_dir).collect()}
    by_plant = q.dq_scorecard_by_plant(spark, small_dir)
    inv = by_plant.filter("domain = 'Inventory'").agg(F.sum("total")).first()[0] or 0
    assert inv == counts["INV-001"] + counts["INV-002"]
    bom_total = by_plant.filter("domain = 'BOM'").agg(F.sum("total")).first()[0] or 0
    assert bom_total == counts["BOM-001"] + counts["BOM-002"]
    pop = {r.rule_id: r for r in q.dq_period_over_period(spark, small_dir)
           .filter("level = 'rule'").collect()}
    assert set(pop) == set(counts)
    for rid, r in pop.items():
        assert r.change == r.current_violations - r.previous_violations
        assert r.new_violations - r.resolved_violations == r.change


def test_custom_rule_matches_its_sql(spark, small_dir):
    got = Counter((r.entity_id, r.detail, r.rule_id, r.domain)
                  for r in q.dq_custom_rule(spark, small_dir).collect())
    want = Counter((r[0], r[1], "PO-001", "Purchasing") for r in duck(small_dir).sql("""
        SELECT l.material_id, 'PO: ' || CAST(l.po_number AS VARCHAR) || ', Line: '
               || coalesce(CAST(l.line_number AS VARCHAR), '')
        FROM purchase_order_line l
        WHERE NOT EXISTS (SELECT 1 FROM material_master m WHERE m.material_id = l.material_id)
    """).fetchall())
    assert got == want and sum(got.values()) > 0
    assert rules.UNKNOWN_ORDER_MATERIAL.rule_id == "PO-001"
