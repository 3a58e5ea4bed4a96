"""Supplier normalization, skew-safe ranking, clusters and fuzzy groups,
each checked against a brute-force version on rows the test builds."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mdengine.functions.columns import normalize_name
from mdengine.operators import graph, ranking, suppliers


def test_normalize_name_handles_unicode_space_case_and_synonyms(spark):
    names = ["  Acme\tSupplies Corporation ", "acme supplies corp", "Straße GmbH",
             "Supplies-Co", "SUPPLIESX Corp", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert got == ["ACME SUPPLY CORP", "ACME SUPPLY CORP", "STRASSE GMBH", "SUPPLY-CO",
                   "SUPPLIESX CORP", None]


def test_row_number_within_matches_a_window_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else (None if i % 50 == 1 else f"K{rnd.randint(0, 300)}")
        day = None if i % 17 == 0 else dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        rows.append((key, day, f"S{rnd.randint(0, 2500):05d}", i))
    df = spark.createDataFrame(rows, "k string, d date, s string, i int")
    order = [F.col("d").asc_nulls_last(), F.col("s").asc(), F.col("i").asc()]
    ours = ranking.row_number_within(df, ["k"], order, "rn")
    ref = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert ({(r.i, r.rn) for r in ours.collect()} == {(r.i, r.rn) for r in ref.collect()})
    assert ours.count() == df.count()


def test_rank_by_value_matches_rank(spark):
    vals = [None, None, 1.5, 1.5, 2.0, 0.0, 3.5, 3.5, 3.5, 10.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    ours = ranking.rank_by_value(df, "v", "r")
    ref = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").asc_nulls_first())))
    assert {(r.i, r.r) for r in ours.collect()} == {(r.i, r.r) for r in ref.collect()}


def _union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}


def test_clusters_match_union_find(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        name = f"Supplier {rnd.randint(0, 150)}"
        tax = rnd.choice([None, "", "  ", f"TX{rnd.randint(0, 200)}"])
        rows.append((f"SUP{i:04d}", name, rnd.choice(["US", "DE", None]), tax))
    rows.append(rows[5])  # an exact repeat of a record
    df = spark.createDataFrame(rows, "sup_id string, sup_name string, country string, tax_id string")
    keyed = suppliers.with_match_keys(df)
    got = {r.sup_id: (r.cluster_id, r.cluster_size)
           for r in suppliers.duplicate_clusters(keyed).collect()}
    local = [(r.sup_id, r.dedup_key, r.tax_id) for r in keyed.collect()]
    by_key, by_tax = {}, {}
    for sid, key, tax in local:
        if key is not None:
            by_key.setdefault(key, set()).add(sid)
        if tax is not None and tax.strip(" ") != "":
            by_tax.setdefault(tax, set()).add(sid)
    want = _union_find({s for s, _, _ in local}, list(by_key.values()) + list(by_tax.values()))
    assert got == want


def _one_edit(a: str, b: str) -> bool:
    if a == b:
        return False
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        return len(diff) == 1 or (len(diff) == 2 and diff[1] == diff[0] + 1
                                  and a[diff[0]] == b[diff[1]] and a[diff[1]] == b[diff[0]])
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_pairs_are_exactly_the_near_ones(spark):
    # Made-up supplier names with typos, swaps and reordered words.
    names = ["ACME METALS", "ACME METLAS", "ACME METAL", "METALS ACME", "BOLT WORKS", "BOLT WORKZ", "XACME METALS",
             "ACME METALSX", "ZEBRA PLASTICS", "ZEBRA PLASTIC CO", "ACME METALS", "IBM A", "IBM B", "BRAVIA LTD 494",
             "BRAVIA LTD 949", "DELTA CO 100", "DELTA CO 101", "A", "B"]
    rows = [(f"S{i}", n, "US", f"T{i // 2}", dt.date(2020, 1, 1)) for i, n in enumerate(names)]
    rows.append(("S99", "ACME METLAS", "DE", None, dt.date(2020, 1, 1)))
    df = spark.createDataFrame(rows, "sup_id string, sup_name string, country string, tax_id string, "
                                     "created_date date")
    out = suppliers.fuzzy_name_pairs(suppliers.with_match_keys(df)).collect()
    digits = lambda n: [c for c in n if c.isdigit()]
    want = {tuple(sorted((a, b))) for a, b in itertools.combinations(sorted(set(names)), 2)
            if digits(a) == digits(b) and (_one_edit(a, b) or sorted(a.split()) == sorted(b.split())
                                           or min(len(a), len(b)) >= 10 and _edits(a, b) == 2)}
    assert {tuple(sorted((r.name_a, r.name_b))) for r in out} == want
    assert len(out) == len(want)
    proven = {tuple(sorted((r.name_a, r.name_b))) for r in out if r.same_tax_id}
    assert proven == {("ACME METALS", "ACME METLAS"), ("ACME METAL", "METALS ACME"), ("BOLT WORKS", "BOLT WORKZ"),
                      ("ACME METALSX", "XACME METALS")} & want


def test_connected_components_isolated_and_chained(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node string")
    links = spark.createDataFrame([("a", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"),
                                   ("e", "t3")], "node string, token string")
    got = {r.node: r.component for r in graph.connected_components(nodes, links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f"}


def test_duplicate_ranking_law(spark, small_dir):
    from mdengine import queries as q
    total = spark.read.parquet(f"{small_dir}/supplier_master.parquet").count()
    assert (q.supplier_golden_records(spark, small_dir).count()
            + q.supplier_duplicates(spark, small_dir).count()) == total
