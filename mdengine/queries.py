"""Every named report as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet dataset per raw extract (see
:mod:`mdengine.sources.tables`).  Parameters that the reports fix -- the as-of
date, the run timestamp, depth limits -- are module constants here and plain
arguments of the operators underneath, so other runs can choose their own.
Most functions return a lazy DataFrame.  BOM and supplier reports store
intermediate tables in the checkpoint folder while they are built; curated
tables, end-to-end jobs and streaming jobs also write their outputs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import completeness_fields, completeness_score
from . import streaming
from .operators import (archiving, bom, code_drift, curation, delivery, golden_materials, history, inventory, lateness, ownership,
                        quality, rules, standard_cost, standardize, supplier_merge, suppliers)
from .plans import jobs, release, storage, upkeep
from .session import materialize, scoped_dir
from .sources.tables import RAW_TABLES, read_table, table_path

AS_OF = _dt.date(2024, 12, 31)
LOAD_TS = _dt.datetime(2025, 1, 1, 2, 0, 0, tzinfo=_dt.timezone.utc)
MAX_DEPTH = 5


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# --------------------------------------------------------------------------- BOM

def _edges(spark, data_dir, **kw):
    header, item = _tables(spark, data_dir, "bom_header", "bom_item")
    return bom.effective_edges(header, item, AS_OF, **kw)


def _costed(spark, data_dir):
    (materials,) = _tables(spark, data_dir, "material_master")
    return bom.cost_paths(bom.explode(_edges(spark, data_dir), MAX_DEPTH), materials)


def _costed_sums(spark, data_dir):
    """Costed paths for reports that only add them up: equal ones are merged."""
    paths = bom.merged_paths(_edges(spark, data_dir), MAX_DEPTH)
    return bom.cost_merged_paths(paths, read_table(spark, data_dir, "material_master"))


def _where_used(spark, data_dir):
    return bom.where_used(_edges(spark, data_dir), read_table(spark, data_dir, "material_master"), MAX_DEPTH)


def bom_effective_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of BOMs active and valid on the as-of date."""
    return _edges(spark, data_dir)


def bom_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path of at most five levels from each BOM parent."""
    return bom.explode(_edges(spark, data_dir), MAX_DEPTH)


def bom_explode_by_plant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explosion over the BOMs of plant US01 and usage 1 only."""
    return bom.explode(_edges(spark, data_dir, plant="US01", bom_usage="1"), MAX_DEPTH)


def bom_costed_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explosion paths with component attributes and extended cost."""
    return _costed(spark, data_dir)


def bom_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root: components, depth, cost and problem counts."""
    return bom.cost_rollup(_costed_sums(spark, data_dir))


def bom_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roots reached by each obsolete, blocked or discontinued component."""
    return bom.impact(_where_used(spark, data_dir))


def bom_impact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of roots reached by each problem component, without lists."""
    return bom.impact_counts(_where_used(spark, data_dir))


def bom_top_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten costliest roots."""
    return bom.top_cost(bom.cost_rollup(_costed_sums(spark, data_dir)), 10)


def bom_top_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five problem components that reach the most roots."""
    return bom.top_impact_of_roots(_where_used(spark, data_dir), 5)


def bom_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials whose structure contains themselves within five levels."""
    return bom.cycle_report(bom.explode(_edges(spark, data_dir), MAX_DEPTH))


def bom_truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roots whose five-level explosion was cut short, with the cut paths."""
    return bom.truncation_report(
        bom.explode(_edges(spark, data_dir), MAX_DEPTH, keep_flag=True), MAX_DEPTH)


def bom_leaf_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root, cost over leaf components only."""
    return bom.leaf_cost_rollup(_costed_sums(spark, data_dir))


def bom_scrap_adjusted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root, rolled-up cost with each quantity raised by its scrap factor."""
    header, item, materials = _tables(spark, data_dir, "bom_header", "bom_item",
                                      "material_master")
    paths = bom.merged_paths(bom.scrap_edges(header, item, AS_OF), MAX_DEPTH)
    return bom.scrap_adjusted_cost(bom.cost_merged_paths(paths, materials))


def bom_explode_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-depth explosion that stops each path before it revisits a material."""
    return bom.explode_unbounded(_edges(spark, data_dir))


def bom_phantom_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explosion in which phantom assemblies pass their components on to the parent."""
    return bom.explode_through_phantoms(_edges(spark, data_dir), MAX_DEPTH)


def bom_where_used_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct roots using each component."""
    return bom.where_used_approx(bom.explode(_edges(spark, data_dir), MAX_DEPTH))


# ------------------------------------------------------------------ data quality

def _rule_tables(spark, data_dir):
    return {n: read_table(spark, data_dir, n) for n in rules.RULE_TABLES}


def _exceptions(spark, data_dir, with_plant=False):
    return quality.run_rules(_rule_tables(spark, data_dir), AS_OF, rules.DEFAULT_RULES,
                             with_plant=with_plant)


def _one_rule(rule_id):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        rule = rules.RULES_BY_ID[rule_id]
        tables = {n: read_table(spark, data_dir, n) for n in rule.tables()}
        return quality.rule_violations(rule, tables, AS_OF)
    run.__name__ = "dq_" + rule_id.lower().replace("-", "_")
    run.__doc__ = f"Rule {rule_id}: {rules.RULES_BY_ID[rule_id].rule_name}."
    return run


dq_mat_001 = _one_rule("MAT-001")
dq_mat_002 = _one_rule("MAT-002")
dq_mat_003 = _one_rule("MAT-003")
dq_mat_004 = _one_rule("MAT-004")
dq_mat_005 = _one_rule("MAT-005")
dq_mat_006 = _one_rule("MAT-006")
dq_bom_001 = _one_rule("BOM-001")
dq_bom_002 = _one_rule("BOM-002")
dq_sup_001 = _one_rule("SUP-001")
dq_sup_002 = _one_rule("SUP-002")
dq_sup_003 = _one_rule("SUP-003")
dq_inv_001 = _one_rule("INV-001")
dq_inv_002 = _one_rule("INV-002")


def dq_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen rules run together, tagged with domain and impact."""
    return _exceptions(spark, data_dir)


def dq_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per rule, zeros included."""
    return quality.rule_counts(_exceptions(spark, data_dir), rules.DEFAULT_RULES)


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain by severity counts with totals."""
    return quality.scorecard(quality.rule_counts(_exceptions(spark, data_dir),
                                                 rules.DEFAULT_RULES))


def dq_scorecard_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception counts by plant, domain and severity."""
    exc = _exceptions(spark, data_dir, with_plant=True)
    return quality.scorecard_by_plant(exc, read_table(spark, data_dir, "plant_material_view"))


def dq_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rule supplied as SQL text (order lines naming unknown materials), run
    through the same framework into the seven-column exception form."""
    tables = {n: read_table(spark, data_dir, n)
              for n in rules.UNKNOWN_ORDER_MATERIAL.tables()}
    return quality.run_rules(tables, AS_OF, [rules.UNKNOWN_ORDER_MATERIAL])


PREVIOUS_AS_OF = _dt.date(2023, 12, 31)


def dq_period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule counts as of this run's date against those of a year earlier.

    Either side sees the extract as it stood then: each material that existed,
    in its latest version of that date or else its earliest known one,
    suppliers created by then, and that date for stock aging.  So a violation
    that a later version mends counts as resolved, while :func:`dq_rule_counts`
    still lists the old version's.
    ``level`` is ``rule`` for the rows of single rules and ``scorecard`` for the
    totals by domain and severity.
    """
    tables = _rule_tables(spark, data_dir)

    def run(day: _dt.date) -> DataFrame:
        created = F.coalesce(F.col("created_date") <= F.lit(day), F.lit(True))
        return quality.run_rules(tables | {
            "material_master": materialize(history.versions_as_of(tables["material_master"], day), "dq-materials"),
            "supplier_master": tables["supplier_master"].filter(created)}, day, rules.DEFAULT_RULES)
    current, previous = run(AS_OF), run(PREVIOUS_AS_OF)
    return quality.with_scorecard(quality.compare_runs(current, previous, rules.DEFAULT_RULES))


# -------------------------------------------------------------- standardization

def standardize_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material records with conformed names, flags, labels and fingerprint."""
    return standardize.standardize_materials(read_table(spark, data_dir, "material_master"),
                                             LOAD_TS)


def standardize_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier records with conformed names, flags and lineage."""
    return standardize.standardize_suppliers(read_table(spark, data_dir, "supplier_master"),
                                             LOAD_TS)


# -------------------------------------------------------------------- suppliers

def _ranked_suppliers(spark, data_dir):
    std = standardize.standardize_suppliers(read_table(spark, data_dir, "supplier_master"),
                                            LOAD_TS)
    return suppliers.rank_duplicates(suppliers.with_match_keys(std))


def supplier_duplicate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys and oldest-first ranks within each key."""
    return _ranked_suppliers(spark, data_dir).select(
        "sup_id", "sup_name", "country", "created_date", "name_normalized", "dedup_key",
        "dedup_rank", "is_duplicate_candidate")


def supplier_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception rows SUP-DUP-001 for every duplicate candidate."""
    return suppliers.duplicate_exceptions(_ranked_suppliers(spark, data_dir))


def supplier_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest record of each match key, with its key and rank; written as
    Parquet in place of the previous table and read back."""
    return jobs.save_table(suppliers.golden_records(_ranked_suppliers(spark, data_dir)),
                           scoped_dir(spark, "supplier_golden_records", data_dir) + "/suppliers")


def supplier_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers linked by match key or tax id, one cluster per real supplier."""
    keyed = suppliers.with_match_keys(
        read_table(spark, data_dir, "supplier_master")
        .select(F.col("supplier_id").alias("sup_id"), F.col("supplier_name").alias("sup_name"),
                "country", "tax_id"))
    return suppliers.duplicate_clusters(keyed).withColumnRenamed("sup_id", "supplier_id")


def supplier_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of supplier names that are one typo apart or reordered."""
    keyed = suppliers.with_match_keys(
        read_table(spark, data_dir, "supplier_master")
        .select(F.col("supplier_id").alias("sup_id"), F.col("supplier_name").alias("sup_name"),
                "country", "tax_id"))
    return suppliers.fuzzy_name_pairs(keyed)


# --------------------------------------------------------------------- delivery

def _otd(spark, data_dir, undelivered_as_late=False):
    header, line, sups = _tables(spark, data_dir, "purchase_order_header",
                                 "purchase_order_line", "supplier_master")
    return delivery.supplier_otd(header, line, sups, undelivered_as_late=undelivered_as_late)


def supplier_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time delivery per supplier, ranked worst first."""
    return _otd(spark, data_dir)


def supplier_otd_reference_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time delivery with undelivered lines counted as late."""
    return _otd(spark, data_dir, undelivered_as_late=True)


def supplier_worst_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten suppliers with the worst on-time delivery."""
    return delivery.worst_suppliers(_otd(spark, data_dir), 10)


def supplier_otd_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time delivery per supplier and month of the promised date."""
    header, line, sups = _tables(spark, data_dir, "purchase_order_header",
                                 "purchase_order_line", "supplier_master")
    return delivery.monthly_otd(header, line, sups)


def supplier_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: rule violations, on-time delivery and duplicate status."""
    sups = read_table(spark, data_dir, "supplier_master")
    base = sups.groupBy("supplier_id").agg(F.min("risk_category").alias("risk_category"),
                                           F.min("single_source_flag").alias("single_source_flag"))
    sup_rules = [r for r in rules.DEFAULT_RULES if r.domain == "Supplier"]
    violations = (quality.run_rules({"supplier_master": sups}, AS_OF, sup_rules)
                  .groupBy(F.col("entity_id").alias("supplier_id"))
                  .agg(F.count(F.lit(1)).alias("sup_rule_violations")))
    otd = _otd(spark, data_dir).groupBy("supplier_id").agg(F.max("otd_pct").alias("otd_pct"))
    dup = (_ranked_suppliers(spark, data_dir).groupBy(F.col("sup_id").alias("supplier_id"))
           .agg(F.bool_or("is_duplicate_candidate").alias("is_duplicate_candidate")))
    return (base.join(violations, "supplier_id", "left").join(otd, "supplier_id", "left")
            .join(dup, "supplier_id", "left")
            .select("supplier_id", "risk_category", "single_source_flag",
                    F.coalesce("sup_rule_violations", F.lit(0)).cast("long")
                    .alias("sup_rule_violations"),
                    "otd_pct",
                    F.coalesce("is_duplicate_candidate", F.lit(False))
                    .alias("is_duplicate_candidate")))


# --------------------------------------------------------------------- curation

def plant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material: plants it is extended to and whether any blocks it."""
    return curation.plant_coverage(read_table(spark, data_dir, "plant_material_view"))


def completeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness score of each material record."""
    return curation.completeness_scores(read_table(spark, data_dir, "material_master"))


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material: stock quantity and value, stocking plants, last movement."""
    return curation.inventory_summary(read_table(spark, data_dir, "inventory_balance"))


def _curated(spark, data_dir):
    mats, plants, inv = _tables(spark, data_dir, "material_master", "plant_material_view",
                                "inventory_balance")
    return curation.curate_materials(standardize.standardize_materials(mats, LOAD_TS),
                                     plants, inv)


def curate_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated materials with coverage, completeness and inventory totals;
    written as Parquet and CSV in place of earlier output and read back."""
    return jobs.save_table(_curated(spark, data_dir),
                           scoped_dir(spark, "curate_materials", data_dir) + "/materials", csv=True)


def dq_pipe_mat_001(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated materials whose unit of measure is invalid."""
    return curation.pipeline_exceptions(_curated(spark, data_dir), [curation.PIPE_MAT_001])


def dq_pipe_mat_002(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active curated materials below 70 percent completeness."""
    return curation.pipeline_exceptions(_curated(spark, data_dir), [curation.PIPE_MAT_002])


def curation_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both curation rules, concatenated."""
    return curation.pipeline_exceptions(_curated(spark, data_dir))


def material_health_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material: violations by severity, best completeness, active flag."""
    mats = read_table(spark, data_dir, "material_master")
    filled = completeness_fields("description", "uom", "lead_time_days", "mrp_controller",
                                 "lot_size", "standard_cost_usd")
    scored = mats.select("material_id", "lifecycle_status",
                         completeness_score(filled).alias("completeness_score"))
    per_mat = scored.groupBy("material_id").agg(
        F.max("completeness_score").alias("best_completeness"),
        F.bool_or(F.col("lifecycle_status").eqNullSafe("ACTIVE")).alias("has_current_active"))
    material_rules = [r for r in rules.DEFAULT_RULES
                      if r.domain in ("Material", "BOM", "Inventory")]
    exc = (quality.run_rules(_rule_tables(spark, data_dir), AS_OF, material_rules)
           .groupBy(F.col("entity_id").alias("material_id"))
           .agg(*[F.count_if(F.col("severity") == s).alias(s.lower())
                  for s in quality.SEVERITIES]))
    return (per_mat.join(exc, "material_id", "left")
            .select("material_id",
                    *[F.coalesce(s.lower(), F.lit(0)).cast("long").alias(s.lower())
                      for s in quality.SEVERITIES],
                    "best_completeness",
                    F.coalesce("has_current_active", F.lit(False)).alias("has_current_active")))


# -------------------------------------------------------------------- inventory

def _mart(spark, data_dir):
    mats, inv = _tables(spark, data_dir, "material_master", "inventory_balance")
    scored = curation.score_standardized(standardize.standardize_materials(mats, LOAD_TS))
    return inventory.aging_mart(inv, scored, AS_OF)


def inventory_aging_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock row with age, bucket, risk flags and material attributes."""
    return _mart(spark, data_dir)


def aging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows and value per aging bucket."""
    return inventory.aging_summary(_mart(spark, data_dir))


def excess_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock flagged as excess or as high value idle."""
    return inventory.excess_report(_mart(spark, data_dir))


def inventory_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of stock age per plant."""
    return inventory.age_quantiles(read_table(spark, data_dir, "inventory_balance"), AS_OF)


def obsolete_stock_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value per plant in obsolete, blocked or discontinued materials."""
    inv, mats = _tables(spark, data_dir, "inventory_balance", "material_master")
    return inventory.obsolete_exposure(inv, mats)


def stock_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock at each material's latest standard cost, beside its carried and
    recorded values, by plant, lifecycle status and age."""
    inv, mats = _tables(spark, data_dir, "inventory_balance", "material_master")
    return inventory.revalue_stock(inv, mats, AS_OF)


SPEND_YEAR = _dt.date(2024, 1, 1), _dt.date(2024, 12, 31)


def supplier_in_full_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered in full and on time per supplier, by goods receipts."""
    return delivery.in_full_on_time(*_tables(spark, data_dir, "purchase_order_header", "purchase_order_line",
                                             "goods_receipt"))


def supplier_group_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase spend per corporate group."""
    return ownership.group_spend(*_tables(spark, data_dir, "supplier_ownership", "purchase_order_header",
                                          "purchase_order_line"))


def supplier_cluster_ownership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether known owners confirm or contradict each cluster of duplicate suppliers."""
    return ownership.check_clusters(supplier_duplicate_clusters(spark, data_dir),
                                    read_table(spark, data_dir, "supplier_ownership"))


def supplier_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate suppliers and move their orders to the record that survives.

    Writes the merged suppliers, a cross-reference, the orders and the clusters to review."""
    sups, owners, orders = _tables(spark, data_dir, "supplier_master", "supplier_ownership", "purchase_order_header")
    out = scoped_dir(spark, "supplier_merge", data_dir)
    clusters = materialize(supplier_duplicate_clusters(spark, data_dir), "supplier-clusters")
    checked = materialize(ownership.check_clusters(clusters, owners), "checked-clusters")
    survivors = materialize(supplier_merge.surviving_records(sups, clusters, checked), "surviving-suppliers")
    merged = jobs.save_table(supplier_merge.cross_reference(clusters, survivors), out + "/cross_reference")
    jobs.save_table(supplier_merge.merged_suppliers(sups, survivors, merged), out + "/suppliers")
    jobs.save_table(supplier_merge.moved_orders(orders, merged), out + "/orders")
    jobs.save_table(clusters.join(checked.filter("verdict = 'CONTRADICTED'").select("cluster_id"), "cluster_id", "left_semi"),
                    out + "/review")
    return jobs.save_table(supplier_merge.merge_report(survivors, merged, orders), out + "/report")


def material_archiving_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the retired materials that nothing needs any more.

    Writes their list, and copies of their master rows, plant views and BOMs; the extracts stay as they are."""
    mats, plants, header, item, stock, orders, lines = _tables(
        spark, data_dir, "material_master", "plant_material_view", "bom_header", "bom_item", "inventory_balance",
        "purchase_order_header", "purchase_order_line")
    out = scoped_dir(spark, "material_archive", data_dir)
    archived = archiving.archivable_materials(mats, header, item, stock, orders, lines, AS_OF)
    report = jobs.save_table(archiving.archive_report(archived, header, plants), out + "/archived")
    jobs.save_table(mats.join(report, "material_id", "left_semi"), out + "/material_master")
    jobs.save_table(plants.join(report, "material_id", "left_semi"), out + "/plant_material_view")
    boms = jobs.save_table(header.join(report, F.col("parent_material") == F.col("material_id"), "left_semi"), out + "/bom_header")
    jobs.save_table(item.join(boms, "bom_number", "left_semi"), out + "/bom_item")
    return report


def bom_standard_cost_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every assembly from its components' latest costs; written in place
    of earlier output and read back."""
    costs = standard_cost.standard_costs(*_tables(spark, data_dir, "bom_header", "bom_item", "material_master"), AS_OF)
    return jobs.save_table(costs, scoped_dir(spark, "bom_standard_cost", data_dir) + "/costs")


def material_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per material from all source systems; written with its
    cross-reference and the records that name no material, and read back."""
    records = golden_materials.conform_records(*_tables(spark, data_dir, "material_master", "source_material"))
    out = scoped_dir(spark, "material_golden_records", data_dir)
    jobs.save_table(golden_materials.cross_reference(records), out + "/cross_reference")
    jobs.save_table(golden_materials.quarantined(records), out + "/quarantine")
    return jobs.save_table(golden_materials.golden_records(records), out + "/materials")


# ---------------------------------------------------------------------- history

def material_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of material records."""
    return history.scd2_history(read_table(spark, data_dir, "material_master"))


# ----------------------------------------------------------- end-to-end jobs
#
# Jobs write under a folder that is stable for a given input folder (see
# mdengine.session.scoped_dir), so a rerun replaces its own outputs.

def bom_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """BOM job: writes explosion, rollup, impact and top reports; returns the
    written costed explosion."""
    mats, header, item = _tables(spark, data_dir, "material_master", "bom_header", "bom_item")
    out = scoped_dir(spark, "bom_analysis_run", data_dir)
    return jobs.run_bom_analysis(mats, header, item, out, AS_OF, MAX_DEPTH).explosion


def dq_scorecard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality job: writes exceptions, rule counts, scorecard and worst
    suppliers; returns the written exception table."""
    names = rules.RULE_TABLES + ("purchase_order_header", "purchase_order_line")
    tables = {n: read_table(spark, data_dir, n) for n in names}
    out = scoped_dir(spark, "dq_scorecard_run", data_dir)
    return jobs.run_quality_scorecard(tables, out, AS_OF).exceptions


def material_curation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curation job: writes curated materials and suppliers, duplicate and
    pipeline exceptions, the aging mart and the audit; returns the audit."""
    mats, plants, sups, inv = _tables(spark, data_dir, "material_master", "plant_material_view",
                                      "supplier_master", "inventory_balance")
    out = scoped_dir(spark, "material_curation_run", data_dir)
    return jobs.run_material_curation(mats, plants, sups, inv, out, AS_OF, LOAD_TS).audit


def curation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each curation stage and the run timestamp, computed
    without writing outputs."""
    mats, plants, sups, inv = _tables(spark, data_dir, "material_master", "plant_material_view",
                                      "supplier_master", "inventory_balance")
    lazy = jobs.curation_outputs(mats, plants, sups, inv, AS_OF, LOAD_TS)
    return jobs.audit_record({
        "raw_material_count": mats,
        "curated_material_count": lazy["curated_materials"],
        "curated_supplier_count": lazy["curated_suppliers"],
        "supplier_duplicates_flagged": lazy["supplier_duplicates"],
        "pipeline_exceptions": lazy["pipeline_exceptions"],
        "inventory_mart_rows": lazy["inventory_aging_mart"]}, LOAD_TS)


def raw_zone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the eight extracts unchanged after checking their schemas."""
    raw = {n: spark.read.parquet(table_path(data_dir, n)) for n in RAW_TABLES}
    return jobs.ingest_raw_zone(raw, scoped_dir(spark, "raw_zone", data_dir))


def curated_material_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the material extract into a curated table keyed by material id.

    The table is versioned under the job folder.  A merge that changes nothing
    commits no new version.
    """
    std = standardize.standardize_materials(read_table(spark, data_dir, "material_master"),
                                            LOAD_TS)
    table_dir = scoped_dir(spark, "curated_material_upsert", data_dir)
    current = storage.read_latest(spark, table_dir)
    if current is None or not history.newer_rows(current, std).isEmpty():
        storage.write_next(history.merge_latest(current, std), table_dir)
    return storage.read_latest(spark, table_dir).select(*history.UPSERT_COLUMNS)


def master_data_release_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curation, data quality and BOM analysis of one state of the extracts, published
    together; returns the number of rows of each output."""
    tables = {n: read_table(spark, data_dir, n) for n in rules.RULE_TABLES}
    manifest = release.release_master_data(tables, scoped_dir(spark, "master_data_release", data_dir), AS_OF, LOAD_TS,
                                           MAX_DEPTH)
    return manifest.select("output_name", "row_count")


def dq_exception_register_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each material exception appeared and was resolved; updates the stored register."""
    mats, plants = _tables(spark, data_dir, "material_master", "plant_material_view")
    return upkeep.update_exception_register(mats, plants, scoped_dir(spark, "exception_register", data_dir), AS_OF, LOAD_TS)


def bom_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings a stored BOM explosion from last year's date to this run's; returns what changed."""
    header, item = _tables(spark, data_dir, "bom_header", "bom_item")
    base = scoped_dir(spark, "bom_refresh", data_dir)
    upkeep.store_explosion(header, item, base, PREVIOUS_AS_OF, LOAD_TS, MAX_DEPTH)
    return upkeep.refresh_explosion(header, item, base, AS_OF, LOAD_TS, MAX_DEPTH)


CODES_SINCE = _dt.date(2024, 1, 1)


def code_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that newly appear in the extracts or are no longer used."""
    tables = {n: read_table(spark, data_dir, n) for n in code_drift.CODE_COLUMNS}
    return code_drift.code_drift(tables, CODES_SINCE)


# -------------------------------------------------------------------- streams

def material_dq_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-row material rules applied to material_master read as a stream;
    returns every exception committed to the sink."""
    base = scoped_dir(spark, "material_dq_stream", data_dir, streaming.definition_key(as_of=AS_OF))
    streaming.start_material_dq_stream(spark, table_path(data_dir, "material_master"),
                                       f"{base}/exceptions", f"{base}/_checkpoint", AS_OF)
    return streaming.read_exception_sink(spark, f"{base}/exceptions")


def otd_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier on-time delivery kept current from order lines read as a
    stream; returns the published per-supplier table."""
    header, sups = _tables(spark, data_dir, "purchase_order_header", "supplier_master")
    base = scoped_dir(spark, "otd_stream", data_dir,
                      streaming.definition_key((), delivery.OTD_COLUMNS))
    streaming.start_otd_stream(spark, table_path(data_dir, "purchase_order_line"), header, sups,
                               f"{base}/otd", f"{base}/_checkpoint")
    if storage.read_latest(spark, f"{base}/otd") is None:
        # No line has arrived yet: publish the empty table with its columns.
        empty = delivery.supplier_line_counts(
            delivery.scored_lines(header, read_table(spark, data_dir, "purchase_order_line")
                                  .limit(0)))
        storage.write_next(delivery.score_suppliers(empty, sups), f"{base}/otd")
    return storage.read_latest(spark, f"{base}/otd")


def delivery_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delivery figures per supplier, kept right from order lines read as a stream."""
    base = scoped_dir(spark, "delivery_trend_stream", data_dir, streaming.definition_key((), streaming.LINE_COLUMNS))
    streaming.start_delivery_trend_stream(spark, table_path(data_dir, "purchase_order_line"),
                                          read_table(spark, data_dir, "purchase_order_header"),
                                          f"{base}/figures", f"{base}/_checkpoint")
    return streaming.read_delivery_trends(spark, f"{base}/figures")


# ---------------------------------------------------------------------- model

FIT_FROM = _dt.date(2024, 1, 1)
HOLDOUT_FROM = _dt.date(2025, 7, 1)


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival probability of every open order line.  Late rates come from
    the oldest deliveries, the model is fitted on later ones and measured on the last."""
    header, line, sups = _tables(spark, data_dir, "purchase_order_header",
                                 "purchase_order_line", "supplier_master")
    lines = materialize(lateness.delivery_lines(header, line, sups), "lateness-lines")
    model = lateness.fit_lateness_model(lines, FIT_FROM, HOLDOUT_FROM)
    return lateness.predict_open_lines(model, lines)


# ------------------------------------------------------------ reference SQL
#
# DuckDB SQL over views named after the raw tables, for the reports composed
# in this module.  Tests compare the reports with it.

MATERIAL_HEALTH_VIEW_SQL = f"""
WITH e AS ({rules.EXCEPTIONS_SQL}),
m AS ({curation.COMPLETENESS_SCORES_SQL}),
s AS (SELECT material_id, bool_or(coalesce(lifecycle_status = 'ACTIVE', false)) AS active
      FROM material_master GROUP BY material_id),
per AS (SELECT material_id, max(completeness_score) AS best_completeness FROM m
        GROUP BY material_id),
x AS (SELECT entity_id,
             count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
             count(*) FILTER (WHERE severity = 'HIGH') AS high,
             count(*) FILTER (WHERE severity = 'MEDIUM') AS medium
      FROM e WHERE domain IN ('Material', 'BOM', 'Inventory') GROUP BY entity_id)
SELECT per.material_id, CAST(coalesce(x.critical, 0) AS BIGINT) AS critical,
       CAST(coalesce(x.high, 0) AS BIGINT) AS high, CAST(coalesce(x.medium, 0) AS BIGINT) AS medium,
       per.best_completeness, s.active AS has_current_active
FROM per JOIN s ON s.material_id = per.material_id
LEFT JOIN x ON x.entity_id = per.material_id
"""

SUPPLIER_RISK_PROFILE_SQL = f"""
WITH base AS (SELECT supplier_id, min(risk_category) AS risk_category,
                     min(single_source_flag) AS single_source_flag
              FROM supplier_master GROUP BY supplier_id),
v AS (SELECT entity_id, count(*) AS n FROM (
        SELECT entity_id FROM ({rules.RULE_SQL["SUP-001"]}) a
        UNION ALL SELECT entity_id FROM ({rules.RULE_SQL["SUP-002"]}) b
        UNION ALL SELECT entity_id FROM ({rules.RULE_SQL["SUP-003"]}) c) u
      GROUP BY entity_id),
o AS (SELECT supplier_id, max(otd_pct) AS otd_pct FROM ({delivery.SUPPLIER_OTD_SQL}) t
      GROUP BY supplier_id),
d AS (SELECT sup_id, bool_or(is_duplicate_candidate) AS dup
      FROM ({suppliers.DUPLICATE_RANKING_SQL}) r GROUP BY sup_id)
SELECT base.supplier_id, base.risk_category, base.single_source_flag,
       CAST(coalesce(v.n, 0) AS BIGINT) AS sup_rule_violations, o.otd_pct,
       coalesce(d.dup, false) AS is_duplicate_candidate
FROM base LEFT JOIN v ON v.entity_id = base.supplier_id
LEFT JOIN o ON o.supplier_id = base.supplier_id
LEFT JOIN d ON d.sup_id = base.supplier_id
"""

CURATION_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM material_master) AS raw_material_count,
       (SELECT count(*) FROM ({curation.CURATE_MATERIALS_SQL}) c) AS curated_material_count,
       (SELECT count(*) FROM ({suppliers.SUPPLIER_GOLDEN_RECORDS_SQL}) g)
         AS curated_supplier_count,
       (SELECT count(*) FROM ({suppliers.SUPPLIER_DUPLICATES_SQL}) d)
         AS supplier_duplicates_flagged,
       (SELECT count(*) FROM ({curation.CURATION_EXCEPTIONS_SQL}) x) AS pipeline_exceptions,
       (SELECT count(*) FROM ({inventory.AGING_MART_SQL}) m) AS inventory_mart_rows,
       TIMESTAMPTZ '2025-01-01 02:00:00+00' AS pipeline_run_ts
"""
