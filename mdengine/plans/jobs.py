"""End-to-end batch jobs.  Each job reads the raw extracts, writes every
output with overwrite semantics (an empty output still carries its columns)
and returns a result object whose DataFrames read the written outputs.

Outputs computed once are read back from storage by the steps after them:
the costed explosion feeds the rollup and the impact, the curated material
table feeds the exceptions and the mart.  Nothing is recomputed per output,
and a rerun after a failure leaves exactly the outputs of one clean run.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import (bom, curation, delivery, inventory, quality, rules, standardize,
                         suppliers)
from ..sources.sinks import read_parquet, write_csv, write_json, write_parquet
from ..sources.tables import RAW_TABLES, conform, read_tables

log = logging.getLogger(__name__)


def save_table(df: DataFrame, path: str, csv: bool = False) -> DataFrame:
    """Write Parquet (and optionally CSV beside it) and return the Parquet
    read back."""
    return save_counted(df, path, csv)[0]


def save_counted(df: DataFrame, path: str, csv: bool = False) -> tuple[DataFrame, int]:
    """:func:`save_table`, also returning the row count, observed while the
    Parquet is written (no extra job)."""
    observation = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    write_parquet(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    saved = read_parquet(df.sparkSession, path)
    if csv:
        write_csv(saved, path + "_csv")
    return saved, int(observation.get["rows"])


@dataclass
class BomRun:
    explosion: DataFrame
    rollup: DataFrame
    impact: DataFrame
    top_cost: list[Row]
    top_impact: list[Row]


def run_bom_analysis(materials: DataFrame, header: DataFrame, item: DataFrame, out_dir: str,
                     as_of: _dt.date, max_depth: int = 5, top_costs: int = 10,
                     top_impacts: int = 5) -> BomRun:
    """Explode, cost, roll up and trace where-used impact; write
    ``bom_explosion`` (Parquet and CSV), ``bom_cost_rollup`` and
    ``bom_impact``, and report the costliest roots and widest impacts."""
    paths = bom.explode(bom.effective_edges(header, item, as_of), max_depth)
    explosion = save_table(bom.cost_paths(paths, materials), f"{out_dir}/bom_explosion", csv=True)
    rollup = save_table(bom.cost_rollup(explosion), f"{out_dir}/bom_cost_rollup")
    impact = save_table(bom.impact(explosion), f"{out_dir}/bom_impact")
    top_cost = save_table(bom.top_cost(rollup, top_costs), f"{out_dir}/bom_top_cost")
    top_impact = save_table(bom.top_impact(impact, top_impacts), f"{out_dir}/bom_top_impact")
    report = BomRun(explosion, rollup, impact,
                    top_cost.orderBy("cost_rank").collect(),
                    top_impact.orderBy("impact_rank").collect())
    for r in report.top_cost:
        log.info("costliest root %s: %s USD", r.root_material, r.total_bom_cost_usd)
    return report


@dataclass
class QualityRun:
    exceptions: DataFrame
    rule_counts: DataFrame
    scorecard: DataFrame
    worst_suppliers: DataFrame


def run_quality_scorecard(tables: Mapping[str, DataFrame], out_dir: str, as_of: _dt.date,
                          rule_set: Sequence[quality.Rule] = rules.DEFAULT_RULES,
                          worst: int = 10) -> QualityRun:
    """Run every rule, write the exception table (Parquet and CSV), then the
    per-rule counts, the scorecard and the worst on-time suppliers."""
    exc = save_table(quality.run_rules(tables, as_of, rule_set), f"{out_dir}/dq_exceptions", csv=True)
    counts = save_table(quality.rule_counts(exc, rule_set), f"{out_dir}/dq_rule_counts")
    card = save_table(quality.scorecard(counts), f"{out_dir}/dq_scorecard")
    otd = delivery.supplier_otd(tables["purchase_order_header"], tables["purchase_order_line"],
                                tables["supplier_master"])
    worst_df = save_table(delivery.worst_suppliers(otd, worst), f"{out_dir}/supplier_worst_otd")
    return QualityRun(exc, counts, card, worst_df)


AUDIT_COLUMNS = ["raw_material_count", "curated_material_count", "curated_supplier_count",
                 "supplier_duplicates_flagged", "pipeline_exceptions", "inventory_mart_rows"]
AUDIT_SCHEMA = T.StructType([T.StructField(c, T.LongType(), True) for c in AUDIT_COLUMNS]
                            + [T.StructField("pipeline_run_ts", T.TimestampType(), True)])


def audit_record(counted: Mapping[str, DataFrame], run_ts: _dt.datetime) -> DataFrame:
    """One row of row counts, one column per entry of ``counted``, plus the
    run timestamp.  Each count is a separate aggregate; they are stacked and
    folded into one row by a single grouping, so no join is needed."""
    stacked = None
    for name, df in counted.items():
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n")
        stacked = one if stacked is None else stacked.unionByName(one)
    return stacked.groupBy().agg(
        *[F.max(F.when(F.col("metric") == name, F.col("n"))).cast("long").alias(name)
          for name in counted],
        F.lit(run_ts).cast("timestamp").alias("pipeline_run_ts"))


def curation_outputs(materials: DataFrame, plant_view: DataFrame, supplier_master: DataFrame,
                     inventory_balance: DataFrame, as_of: _dt.date,
                     load_ts: _dt.datetime) -> dict[str, DataFrame]:
    """The curation run's outputs as lazy DataFrames."""
    std = standardize.standardize_materials(materials, load_ts)
    curated = curation.curate_materials(std, plant_view, inventory_balance)
    ranked = suppliers.rank_duplicates(suppliers.with_match_keys(
        standardize.standardize_suppliers(supplier_master, load_ts)))
    return {
        "curated_materials": curated,
        "ranked_suppliers": ranked,
        "curated_suppliers": suppliers.golden_records(ranked),
        "supplier_duplicates": suppliers.duplicate_exceptions(ranked),
        "pipeline_exceptions": curation.pipeline_exceptions(curated),
        "inventory_aging_mart": inventory.aging_mart(inventory_balance, curated, as_of),
    }


@dataclass
class CurationRun:
    audit: DataFrame
    curated_materials: DataFrame
    curated_suppliers: DataFrame
    supplier_duplicates: DataFrame
    pipeline_exceptions: DataFrame
    inventory_aging_mart: DataFrame


def run_material_curation(materials: DataFrame, plant_view: DataFrame,
                          supplier_master: DataFrame, inventory_balance: DataFrame,
                          out_dir: str, as_of: _dt.date, load_ts: _dt.datetime) -> CurationRun:
    """Raw to curated: standardize, deduplicate suppliers, curate materials,
    raise pipeline exceptions, build the aging mart and write an audit record.

    Layout under ``out_dir``: ``curated/material_master`` and
    ``curated/supplier_master`` (Parquet, with ``_csv`` copies),
    ``exceptions/supplier_duplicates`` and ``exceptions/pipeline_exceptions``
    (CSV, with Parquet beside), ``curated/inventory_aging_mart`` and
    ``curated/pipeline_audit`` (JSON, with Parquet beside).
    """
    lazy = curation_outputs(materials, plant_view, supplier_master, inventory_balance,
                            as_of, load_ts)
    curated, n_curated = save_counted(lazy["curated_materials"],
                                       f"{out_dir}/curated/material_master", csv=True)
    ranked = save_table(lazy["ranked_suppliers"], f"{out_dir}/staging/supplier_ranked")
    golden, n_golden = save_counted(suppliers.golden_records(ranked),
                                     f"{out_dir}/curated/supplier_master", csv=True)
    dups, n_dups = save_counted(suppliers.duplicate_exceptions(ranked),
                                 f"{out_dir}/exceptions/supplier_duplicates", csv=True)
    exc, n_exc = save_counted(curation.pipeline_exceptions(curated),
                               f"{out_dir}/exceptions/pipeline_exceptions", csv=True)
    mart, n_mart = save_counted(inventory.aging_mart(inventory_balance, curated, as_of),
                                 f"{out_dir}/curated/inventory_aging_mart", csv=True)
    # Counts were observed while each output was written; the raw count is
    # one more aggregate over the extract.
    counts = {"raw_material_count": materials.count(), "curated_material_count": n_curated,
              "curated_supplier_count": n_golden, "supplier_duplicates_flagged": n_dups,
              "pipeline_exceptions": n_exc, "inventory_mart_rows": n_mart}
    spark = materials.sparkSession
    audit = spark.createDataFrame([(*counts.values(), load_ts)], AUDIT_SCHEMA)
    audit = save_table(audit, f"{out_dir}/curated/pipeline_audit_table")
    write_json(audit.coalesce(1), f"{out_dir}/curated/pipeline_audit")
    return CurationRun(audit, curated, golden, dups, exc, mart)


def ingest_raw_zone(tables: Mapping[str, DataFrame], raw_dir: str) -> DataFrame:
    """Check each extract against its declared schema and land it unchanged
    in ``raw_dir/<table>``.  Every schema is checked before anything is
    written, so a bad extract fails the run without partial output.  Returns
    one row per table with the landed row count."""
    for name, df in tables.items():
        conform(df, name)
    counts = None
    for name, df in tables.items():
        landed = save_table(df, f"{raw_dir}/{name}")
        one = landed.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def ingest_csv_extracts(spark, csv_dir: str, raw_dir: str) -> DataFrame:
    """Land headered CSV extracts (``<table>.csv`` under ``csv_dir``) in the
    raw zone as Parquet, typed by their declared schemas: empty cells become
    null and unparseable numbers or dates become null."""
    return ingest_raw_zone(read_tables(spark, csv_dir, RAW_TABLES, fmt="csv"), raw_dir)


__all__ = ["ingest_csv_extracts", "run_bom_analysis", "run_quality_scorecard", "run_material_curation",
           "ingest_raw_zone", "audit_record", "curation_outputs", "RAW_TABLES"]
