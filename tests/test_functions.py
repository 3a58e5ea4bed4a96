"""Properties of the shared column expressions, checked on generated batches
(one Spark query per batch)."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from mdengine.functions.columns import (aging_bucket, blank, completeness_score, normalize_name,
                                        pct_tenths, record_hash)
from mdengine.operators import inventory

SETTINGS = settings(max_examples=5, deadline=None)


def _half_up_pct(a: int, b: int) -> Decimal:
    return (Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=60))
def test_percentages_round_half_up_exactly(spark, pairs):
    rows = [(min(a, b), max(a, b)) for a, b in pairs] + [(1, 8), (1, 16), (5, 0), (0, 0)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [(r.a, r.b, r.p) for r in df.select("a", "b", pct_tenths("a", "b").alias("p")).collect()]
    for a, b, p in got:
        assert p == (None if b == 0 else _half_up_pct(a, b)), (a, b, p)


def test_completeness_scores_take_the_six_values(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "n int")
    got = [r[0] for r in df.select(completeness_score("n")).orderBy("n").collect()]
    assert [str(x) for x in got] == ["0.0", "16.7", "33.3", "50.0", "66.7", "83.3", "100.0"]


@SETTINGS
@given(st.lists(st.text(alphabet=" \t ab", max_size=6), min_size=1, max_size=40))
def test_blank_means_only_plain_spaces(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    for t, is_blank in df.select("t", blank("t").alias("b")).collect():
        assert is_blank == (t is None or t.strip(" ") == "")


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="a|:V1N", max_size=4)),
                          st.one_of(st.none(), st.text(alphabet="a|:V1N", max_size=4))),
                min_size=2, max_size=40))
def test_record_hash_tells_different_tuples_apart(spark, pairs):
    df = spark.createDataFrame(pairs, "x string, y string")
    got = {(r.x, r.y): r.h for r in df.select("x", "y", record_hash("x", "y").alias("h")).collect()}
    assert len(set(got.values())) == len(got)


@SETTINGS
@given(st.lists(st.text(alphabet="abcXYZ \t  -.", max_size=15), min_size=1,
                max_size=30))
def test_normalized_names_are_stable_and_trimmed(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = df.select(normalize_name("n").alias("m"))
    rows = once.select("m", normalize_name("m").alias("mm")).collect()
    for m, mm in rows:
        assert m == mm
        assert m == m.strip(" ") and "  " not in m and "\t" not in m and " " not in m


def test_aging_buckets_at_their_bounds(spark):
    days = [-5, 0, 30, 31, 90, 91, 180, 181, 365, 366, None]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(aging_bucket("d")).collect()]
    assert got == ["0-30 days", "0-30 days", "0-30 days", "31-90 days", "31-90 days",
                   "91-180 days", "91-180 days", "181-365 days", "181-365 days",
                   "365+ days (excess/obsolete risk)", "365+ days (excess/obsolete risk)"]
    assert inventory.EXCESS_DAYS == 365


def test_days_between_counts_whole_days(spark):
    from mdengine.functions.columns import days_between
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 1, 2),), (None,)],
                               "d date")
    got = [r[0] for r in df.select(days_between("d", dt.date(2024, 12, 31))).collect()]
    assert got == [1, -2, None]
