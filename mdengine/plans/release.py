"""Tables that are published together or not at all.

A run writes its tables one by one into a folder of its own, where nobody looks.
Then it commits a manifest that names them all.  Readers go by the newest
committed manifest, so they change from one whole set to the next in a single
step, and a run that stops halfway leaves no trace in what they see.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bom, curation, inventory, quality, rules, standardize, suppliers
from ..session import materialize
from . import storage
from .jobs import save_counted

MANIFEST_SCHEMA = "output_name string, path string, row_count long, run_ts timestamp"


class Release:
    """One run's tables, visible to readers of ``base_dir`` once :meth:`commit` returns."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base_dir = spark, base_dir
        self.folder = f"{base_dir}/data/{uuid.uuid4().hex}"
        self.saved: dict[str, tuple[str, int]] = {}

    def save(self, name: str, table: DataFrame) -> DataFrame:
        """Write one table, with its columns even when empty, and return it read back."""
        path = f"{self.folder}/{name}"
        stored, rows = save_counted(table, path)
        self.saved[name] = path, rows
        return stored

    def keep(self, names: list[str]) -> None:
        """Take tables over from the release before, as they are stored."""
        for row in read_manifest(self.spark, self.base_dir).filter(F.col("output_name").isin(names)).collect():
            self.saved[row.output_name] = row.path, row.row_count

    def commit(self, run_ts: _dt.datetime) -> DataFrame:
        """Switch readers to this run's tables.  The manifest is also the run's audit record."""
        rows = [(name, path, count, run_ts) for name, (path, count) in self.saved.items()]
        return storage.write_next(self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1), f"{self.base_dir}/releases")


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """What the newest release holds, with row counts and the run's timestamp; None before the first."""
    return storage.read_latest(spark, f"{base_dir}/releases")


def read_released(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All tables of the newest release.  Reading the manifest once keeps them of one run."""
    manifest = read_manifest(spark, base_dir)
    return {} if manifest is None else {row.output_name: spark.read.parquet(row.path) for row in manifest.collect()}


class InputChanged(RuntimeError):
    """The raw tables were replaced while a run was reading them."""


def release_master_data(tables: Mapping[str, DataFrame], base_dir: str, as_of: _dt.date, load_ts: _dt.datetime,
                        max_depth: int = 5) -> DataFrame:
    """Curation, data quality and BOM analysis of one state of the raw tables, published together.

    Returns the manifest.  If a raw file is replaced, added or removed while the run is under
    way, nothing is published and :class:`InputChanged` is raised."""
    spark = next(iter(tables.values())).sparkSession
    before = storage.file_states(spark, tables.values())
    release = Release(spark, base_dir)
    stock = tables["inventory_balance"]
    curated = release.save("curate_materials", curation.curate_materials(
        standardize.standardize_materials(tables["material_master"], load_ts), tables["plant_material_view"], stock))
    ranked = materialize(suppliers.rank_duplicates(suppliers.with_match_keys(
        standardize.standardize_suppliers(tables["supplier_master"], load_ts))), "release-suppliers")
    release.save("supplier_golden_records", suppliers.golden_records(ranked))
    release.save("supplier_duplicates", suppliers.duplicate_exceptions(ranked))
    release.save("curation_exceptions", curation.pipeline_exceptions(curated))
    release.save("inventory_aging_mart", inventory.aging_mart(stock, curated, as_of))
    exceptions = release.save("dq_exceptions", quality.run_rules(tables, as_of, rules.DEFAULT_RULES))
    counts = release.save("dq_rule_counts", quality.rule_counts(exceptions, rules.DEFAULT_RULES))
    release.save("dq_scorecard", quality.scorecard(counts))
    edges = bom.effective_edges(tables["bom_header"], tables["bom_item"], as_of)
    explosion = release.save("bom_costed_explosion", bom.cost_paths(bom.explode(edges, max_depth), tables["material_master"]))
    release.save("bom_cost_rollup", bom.cost_rollup(explosion))
    release.save("bom_impact", bom.impact(explosion))
    if storage.file_states(spark, tables.values()) != before:
        raise InputChanged("raw tables changed during the run; nothing was published")
    return release.commit(load_ts)
