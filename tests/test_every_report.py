"""Every named report runs end to end on the table copy with nulls, repeated
rows and repeated keys, and returns the same schema when run again."""

from __future__ import annotations

import inspect

import pytest

from mdengine import queries as q

REPORTS = sorted(
    name for name, fn in vars(q).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == q.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def test_reports_are_discovered():
    assert len(REPORTS) >= 69
    assert "bom_cost_rollup" in REPORTS and "late_delivery_model" in REPORTS


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_odd_rows(spark, odd_dir, name):
    df = getattr(q, name)(spark, odd_dir)
    df.write.format("noop").mode("overwrite").save()
    assert getattr(q, name)(spark, odd_dir).schema == df.schema


@pytest.fixture(scope="module")
def empty_dir(spark, scratch):
    import tempfile

    from mdengine.sources.tables import TABLE_SCHEMAS
    folder = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_empty_extracts(spark, empty_dir, name):
    df = getattr(q, name)(spark, empty_dir)
    df.write.format("noop").mode("overwrite").save()
