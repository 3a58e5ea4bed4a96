"""Compare a DataFrame with DuckDB SQL over the same Parquet tables: same
column names, compatible types and the same multiset of rows."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

from mdengine.sources.tables import RAW_TABLES, table_path

_TYPES = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "date": "DATE",
          "boolean": "BOOLEAN", "double": "DOUBLE", "timestamp": "TIMESTAMP WITH TIME ZONE"}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("n", repr(round(v, 9)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _spark_type(t) -> str:
    s = t.simpleString()
    if s.startswith("decimal"):
        return s.upper()
    return _TYPES.get(s, s.upper())


def assert_matches(df, sql: str, data_dir: str, check_types: bool = True,
                   allow_empty: bool = False) -> int:
    con = duck(data_dir)
    rel = con.sql(sql)
    assert df.columns == rel.columns, (df.columns, rel.columns)
    if check_types:
        spark_types = [_spark_type(f.dataType) for f in df.schema.fields]
        duck_types = [str(t) for t in rel.types]
        for name, a, b in zip(df.columns, spark_types, duck_types):
            assert a == b or (a == "TIMESTAMP" and b.startswith("TIMESTAMP")), (name, a, b)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    if got != want:
        only_got = list((got - want).items())[:5]
        only_want = list((want - got).items())[:5]
        raise AssertionError(f"rows differ\n spark only: {only_got}\n sql only: {only_want}")
    if not allow_empty:
        assert sum(got.values()) > 0, "both sides are empty"
    return sum(got.values())
