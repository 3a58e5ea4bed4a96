"""Round trips through the CSV, Parquet and JSON sinks and the typed CSV scan."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mdengine.sources import sinks
from mdengine.sources.tables import RAW_TABLES, TABLE_SCHEMAS, coerce_types, read_table, read_tables


def test_every_extract_round_trips_through_csv(spark, odd_dir, scratch):
    out = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    for name in RAW_TABLES:
        sinks.write_csv(read_table(spark, odd_dir, name), os.path.join(out, f"{name}.csv"))
    back = read_tables(spark, out, fmt="csv")
    for name in RAW_TABLES:
        want = read_table(spark, odd_dir, name)
        got = back[name]
        assert got.schema == want.schema, name
        # An empty text cell reads back as null; every other value comes back
        # exactly.
        norm = [F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, StringType) else F.col(f.name)
                for f in want.schema.fields]
        assert want.select(norm).exceptAll(got).count() == 0, name
        assert got.exceptAll(want.select(norm)).count() == 0, name


def test_quotes_newlines_and_empty_tables(spark, scratch):
    out = tempfile.mkdtemp(prefix="quotes-", dir=scratch)
    # Made-up supplier rows with awkward text.
    rows = [("S1", 'Acme "Best" Parts', "a,b", "US", None, "NET30", "USD", "LOW", "Y", "N", "Y",
             dt.date(2020, 1, 2)),
            ("S2", "Line one\nline two", "", None, "NA", None, "USD", "HIGH", "N", "Y", "N", None)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["supplier_master"])
    sinks.write_csv(df, os.path.join(out, "supplier_master.csv"))
    got = {r.supplier_id: r for r in read_table(spark, out, "supplier_master", "csv", multi_line=True).collect()}
    assert got["S1"].supplier_name == 'Acme "Best" Parts' and got["S1"].supplier_site == "a,b"
    assert got["S2"].supplier_name == "Line one\nline two"
    assert got["S2"].tax_id == "NA" and got["S2"].created_date is None
    empty = df.limit(0)
    sinks.write_csv(empty, os.path.join(out, "empty.csv"))
    with open(next(p for p in (os.path.join(out, "empty.csv", f)
                               for f in os.listdir(os.path.join(out, "empty.csv")))
                   if p.endswith(".csv"))) as fh:
        assert fh.readline().strip().startswith("supplier_id,supplier_name")
    sinks.write_json(df, os.path.join(out, "json"))
    assert spark.read.schema(df.schema).json(os.path.join(out, "json")).count() == 2


def test_unparseable_numbers_become_null(spark):
    raw = spark.createDataFrame([("M1", "12", "3.5", "x"), ("M2", "", "abc", "")],
                                "material_id string, lead_time_days string, "
                                "standard_cost_usd string, uom string")
    schema = TABLE_SCHEMAS["material_master"]
    sub = type(schema)([schema[c] for c in raw.columns])
    got = coerce_types(raw, sub).collect()
    assert (got[0].lead_time_days, got[0].standard_cost_usd) == (12, Decimal("3.50"))
    assert (got[1].lead_time_days, got[1].standard_cost_usd, got[1].uom) == (None, None, None)


def test_registered_views_answer_sql(spark, small_dir):
    from mdengine.sources.tables import register_views
    names = register_views(read_tables(spark, small_dir, ["bom_header", "bom_item"]))
    assert names == ["bom_header", "bom_item"]
    n = spark.sql("SELECT count(*) FROM bom_item i JOIN bom_header h USING (bom_number)").first()[0]
    assert n > 0
