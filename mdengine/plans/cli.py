"""Command-line entry to the batch jobs.

Run with ``python -m`` where PySpark is installed (session settings come from
``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``).  Examples::

    python -m mdengine.plans.cli bom --data-dir s3a://erp/raw --out-dir s3a://erp/bom \\
        --as-of 2024-12-31
    python -m mdengine.plans.cli curation --data-dir /data/raw --out-dir /data/curated \\
        --as-of 2024-12-31 --load-ts 2025-01-01T02:00:00+00:00
    python -m mdengine.plans.cli ingest --data-dir /landing/csv --out-dir /data/raw --csv

Jobs: ``bom`` (explosion, rollup, impact, top reports), ``quality`` (exception
table, rule counts, scorecard, worst suppliers), ``curation`` (curated tables,
duplicate and pipeline exceptions, aging mart, audit) and ``ingest`` (schema
check and landing of the eight extracts).  Every job replaces its outputs.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from pyspark.sql import SparkSession

from ..operators import rules
from ..sources.tables import RAW_TABLES, read_tables
from . import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="mdengine.plans.cli", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=["bom", "quality", "curation", "ingest"])
    p.add_argument("--data-dir", required=True, help="folder of the raw extracts")
    p.add_argument("--out-dir", required=True, help="folder the job writes to")
    p.add_argument("--as-of", type=_dt.date.fromisoformat, help="as-of date, YYYY-MM-DD")
    p.add_argument("--load-ts", type=_dt.datetime.fromisoformat,
                   help="run timestamp with offset, e.g. 2025-01-01T02:00:00+00:00")
    p.add_argument("--max-depth", type=int, default=5, help="BOM levels to explode")
    p.add_argument("--csv", action="store_true", help="extracts are headered CSV files")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Run one job; returns a small summary (printed when run as a program)."""
    args = _parser().parse_args(argv)
    if args.job in ("bom", "quality", "curation") and args.as_of is None:
        raise SystemExit("--as-of is required for this job")
    if args.job == "curation" and args.load_ts is None:
        raise SystemExit("--load-ts is required for the curation job")
    spark = spark or SparkSession.builder.appName(f"mdengine-{args.job}").getOrCreate()
    fmt = "csv" if args.csv else "parquet"
    if args.job == "ingest":
        landed = jobs.ingest_raw_zone(read_tables(spark, args.data_dir, RAW_TABLES, fmt),
                                      args.out_dir)
        return {r.table_name: r.row_count for r in landed.collect()}
    if args.job == "bom":
        t = read_tables(spark, args.data_dir, ["material_master", "bom_header", "bom_item"], fmt)
        run = jobs.run_bom_analysis(t["material_master"], t["bom_header"], t["bom_item"],
                                    args.out_dir, args.as_of, args.max_depth)
        return {"top_cost": [r.asDict() for r in run.top_cost],
                "top_impact": [r.asDict() for r in run.top_impact]}
    if args.job == "quality":
        names = rules.RULE_TABLES + ("purchase_order_header", "purchase_order_line")
        run = jobs.run_quality_scorecard(read_tables(spark, args.data_dir, names, fmt),
                                         args.out_dir, args.as_of)
        return {r.domain: r.total for r in run.scorecard.collect()}
    t = read_tables(spark, args.data_dir, ["material_master", "plant_material_view",
                                           "supplier_master", "inventory_balance"], fmt)
    run = jobs.run_material_curation(t["material_master"], t["plant_material_view"],
                                     t["supplier_master"], t["inventory_balance"],
                                     args.out_dir, args.as_of, args.load_ts)
    return run.audit.first().asDict()


if __name__ == "__main__":
    print(main(sys.argv[1:]))
