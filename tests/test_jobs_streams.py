"""End-to-end jobs, restartable streams, plan shape and the lateness model."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from mdengine import queries as q
from mdengine.operators import delivery, lateness, quality
from mdengine.plans import jobs, storage
from mdengine.sources.tables import SchemaMismatch, read_table, read_tables
from mdengine.streaming import jobs as streams

AS_OF = dt.date(2024, 12, 31)
TS = dt.datetime(2025, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


def _split_into_deliveries(spark, df, staging: str, parts: int) -> list[list[str]]:
    """Write ``df`` as several Parquet files and group them into two deliveries."""
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    half = len(files) // 2
    return [files[:half], files[half:]]


def _deliver(files, source_dir):
    for f in files:
        shutil.copy(f, source_dir)


def test_material_stream_restart_loses_and_repeats_nothing(spark, small_dir, scratch):
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    source = os.path.join(base, "source")
    os.makedirs(source)
    raw = read_table(spark, small_dir, "material_master")
    first, second = _split_into_deliveries(spark, raw, os.path.join(base, "staging"), 6)
    sink, ck = os.path.join(base, "sink"), os.path.join(base, "ck")
    _deliver(first, source)
    streams.start_material_dq_stream(spark, source, sink, ck, AS_OF, max_files_per_trigger=1)
    partial = streams.read_exception_sink(spark, sink).count()
    _deliver(second, source)
    streams.start_material_dq_stream(spark, source, sink, ck, AS_OF, max_files_per_trigger=1)
    streams.start_material_dq_stream(spark, source, sink, ck, AS_OF)  # nothing new
    final = streams.read_exception_sink(spark, sink)
    batch = quality.run_rules({"material_master": raw}, AS_OF, streams.MATERIAL_STREAM_RULES)
    assert 0 < partial < final.count()
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))


def test_otd_stream_restart_matches_batch(spark, small_dir, scratch):
    base = tempfile.mkdtemp(prefix="otd-", dir=scratch)
    source = os.path.join(base, "source")
    os.makedirs(source)
    header, line, sups = (read_table(spark, small_dir, n) for n in
                          ("purchase_order_header", "purchase_order_line", "supplier_master"))
    first, second = _split_into_deliveries(spark, line, os.path.join(base, "staging"), 4)
    table, ck = os.path.join(base, "otd"), os.path.join(base, "ck")
    _deliver(first, source)
    streams.start_otd_stream(spark, source, header, sups, table, ck, max_files_per_trigger=1)
    _deliver(second, source)
    streams.start_otd_stream(spark, source, header, sups, table, ck, max_files_per_trigger=1)
    got = sorted(map(tuple, storage.read_latest(spark, table).collect()))
    want = sorted(map(tuple, delivery.supplier_otd(header, line, sups).collect()))
    assert got == want and got


def test_curation_job_writes_outputs_and_reruns_identically(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="curation-", dir=scratch)
    t = read_tables(spark, small_dir, ["material_master", "plant_material_view",
                                       "supplier_master", "inventory_balance"])
    args = (t["material_master"], t["plant_material_view"], t["supplier_master"],
            t["inventory_balance"], out, AS_OF, TS)
    first = jobs.run_material_curation(*args).audit.first().asDict()
    assert first["raw_material_count"] == first["curated_material_count"]
    assert (first["curated_supplier_count"] + first["supplier_duplicates_flagged"]
            == t["supplier_master"].count())
    assert first["inventory_mart_rows"] >= t["inventory_balance"].count()
    for sub in ("curated/material_master", "curated/material_master_csv",
                "curated/supplier_master_csv", "exceptions/supplier_duplicates_csv",
                "exceptions/pipeline_exceptions_csv", "curated/inventory_aging_mart",
                "curated/pipeline_audit"):
        assert os.path.exists(os.path.join(out, sub, "_SUCCESS")), sub
    second = jobs.run_material_curation(*args).audit.first().asDict()
    assert first == second
    lazy = q.curation_audit(spark, small_dir).first().asDict()
    assert lazy == first
    mart = spark.read.parquet(os.path.join(out, "curated/inventory_aging_mart"))
    summary = q.aging_summary(spark, small_dir).agg(F.sum("total_value")).first()[0]
    assert mart.agg(F.sum("total_value_usd")).first()[0] == summary


def test_raw_ingest_rejects_a_bad_schema_before_writing(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="raw-", dir=scratch)
    t = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in
         ("material_master", "bom_item")}
    t["bom_item"] = t["bom_item"].drop("quantity")
    with pytest.raises(SchemaMismatch):
        jobs.ingest_raw_zone(t, out)
    assert os.listdir(out) == []
    t["bom_item"] = spark.read.parquet(f"{small_dir}/bom_item.parquet").withColumn(
        "item_number", F.col("item_number").cast("string"))
    with pytest.raises(SchemaMismatch):
        jobs.ingest_raw_zone(t, out)


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


@pytest.mark.parametrize("name", ["dq_exceptions", "supplier_otd", "curate_materials",
                                  "inventory_aging_mart", "bom_cost_rollup",
                                  "supplier_duplicate_ranking", "dq_scorecard"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_row_rules_share_one_scan_per_table(spark, small_dir):
    plan = _plan(q.dq_exceptions(spark, small_dir))
    # material, supplier and inventory row rules: one generator each
    generators = [ln for ln in plan.splitlines() if re.match(r"^\(\d+\) Generate", ln)]
    assert len(generators) == 3


def test_filters_reach_the_parquet_scan(spark, small_dir):
    text = _plan(q.bom_effective_edges(spark, small_dir))
    assert "EqualTo(bom_status,ACTIVE)" in text
    assert "LessThanOrEqual(valid_from,2024-12-31)" in text
    assert "ReadSchema: struct<bom_number:string,parent_material:string,valid_from:date," \
           "valid_to:date,bom_status:string>" in text


def test_scans_read_only_the_columns_a_report_uses(spark, small_dir):
    text = _plan(q.inventory_age_quantiles(spark, small_dir))
    assert "ReadSchema: struct<plant:string,last_movement_date:date>" in text
    text = _plan(q.plant_coverage(spark, small_dir))
    assert "ReadSchema: struct<material_id:string,plant:string,plant_status:string>" in text


def test_results_survive_repartitioning(spark, small_dir):
    from mdengine.operators import bom
    t = read_tables(spark, small_dir, ["bom_header", "bom_item", "material_master"])
    a = bom.cost_rollup(bom.cost_paths(bom.explode(bom.effective_edges(
        t["bom_header"], t["bom_item"], AS_OF)), t["material_master"]))
    b = bom.cost_rollup(bom.cost_paths(bom.explode(bom.effective_edges(
        t["bom_header"].repartition(7), t["bom_item"].repartition(3), AS_OF)),
        t["material_master"].repartition(5)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_lateness_model_is_calibrated_on_held_out_lines(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = read_tables(spark, data, ["purchase_order_header", "purchase_order_line",
                                  "supplier_master"])
    lines = lateness.delivery_lines(t["purchase_order_header"], t["purchase_order_line"],
                                    t["supplier_master"])
    model = lateness.fit_lateness_model(lines, dt.date(2024, 1, 1), dt.date(2025, 7, 1))
    assert model.holdout_rows > 1000
    # Held-out lines: the mean predicted probability tracks the observed rate,
    # and the log loss is no worse than that of the rate itself.
    assert abs(model.holdout_mean_probability - model.holdout_late_rate) < 0.05
    rate = model.holdout_late_rate
    assert model.holdout_log_loss < -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate)) + 0.01
    preds = lateness.predict_open_lines(model, lines)
    open_lines = lines.filter(F.col("actual_delivery_date").isNull()).count()
    assert preds.count() == open_lines
    assert preds.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0


def test_lateness_model_finds_a_late_supplier(spark):
    # Made-up lines: supplier S0 is late nine times in ten, the others once in ten.
    lines = spark.range(12_000).select(
        F.col("id").alias("po_number"), F.lit(10).alias("line_number"), F.lit("M").alias("material_id"),
        F.lit(1).alias("quantity_ordered"), F.lit(1.0).alias("unit_price_usd"),
        F.concat(F.lit("S"), (F.col("id") % 4).cast("string")).alias("supplier_id"),
        F.expr("date_add(date '2023-01-01', int(id % 1000))").alias("promised_delivery_date"),
        F.lit(dt.date(2022, 1, 1)).alias("po_date"), F.lit("P").alias("plant"), F.lit("LOW").alias("risk_category"))
    draw = F.pmod(F.xxhash64("po_number"), F.lit(10))
    late = F.when(F.col("supplier_id") == "S0", draw < 9).otherwise(draw < 1)
    lines = lines.withColumn("late", late.cast("double")).withColumn("actual_delivery_date", F.col("promised_delivery_date"))
    model = lateness.fit_lateness_model(lines, dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    assert model.holdout_auc > 0.8


def test_command_line_jobs(spark, small_dir, scratch):
    from mdengine.plans import cli
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch)
    card = cli.main(["quality", "--data-dir", small_dir, "--out-dir", out + "/q",
                     "--as-of", "2024-12-31"], spark)
    assert set(card) == {"Material", "BOM", "Supplier", "Inventory", "TOTAL"}
    assert card["TOTAL"] == spark.read.parquet(out + "/q/dq_exceptions").count()
    bom_report = cli.main(["bom", "--data-dir", small_dir, "--out-dir", out + "/b",
                           "--as-of", "2024-12-31"], spark)
    assert len(bom_report["top_cost"]) == 10
    audit = cli.main(["curation", "--data-dir", small_dir, "--out-dir", out + "/c",
                      "--as-of", "2024-12-31", "--load-ts", "2025-01-01T02:00:00+00:00"], spark)
    assert audit["raw_material_count"] == audit["curated_material_count"]
    landed = cli.main(["ingest", "--data-dir", small_dir, "--out-dir", out + "/raw"], spark)
    assert len(landed) == 8 and all(n > 0 for n in landed.values())
    with pytest.raises(SystemExit):
        cli.main(["bom", "--data-dir", small_dir, "--out-dir", out + "/x"], spark)


def test_hot_component_join_is_split_at_run_time(spark):
    """With skew thresholds scaled down to the test data, adaptive execution
    splits the partition of the raw part used by a large share of BOM items
    when paths meet the material master."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "32"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = q.bom_costed_explosion(spark, data)
        df.collect()
        final = _plan(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in final
    assert "SortMergeJoin(skew=true) LeftOuter" in final


def test_lateness_model_without_anything_to_learn(spark, small_dir):
    t = read_tables(spark, small_dir, ["purchase_order_header", "purchase_order_line",
                                       "supplier_master"])
    lines = lateness.delivery_lines(t["purchase_order_header"],
                                    t["purchase_order_line"].limit(0), t["supplier_master"])
    model = lateness.fit_lateness_model(lines, dt.date(2024, 1, 1), dt.date(2025, 7, 1))
    assert model.pipeline is None and model.holdout_rows == 0
    open_lines = lateness.delivery_lines(t["purchase_order_header"], t["purchase_order_line"],
                                         t["supplier_master"])
    preds = lateness.predict_open_lines(model, open_lines)
    assert preds.count() == open_lines.filter(F.col("actual_delivery_date").isNull()).count()
    assert preds.filter(F.col("late_probability") != 0.0).count() == 0


@pytest.mark.parametrize("report", ["dq_mat_005", "dq_exceptions"])
def test_keys_of_large_tables_are_not_sent_to_every_executor(spark, small_dir, report):
    plan = getattr(q, report)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    anti_joins = [x for x in plan.splitlines() if "LeftAnti" in x]
    assert anti_joins and not [x for x in anti_joins if "Broadcast" in x]


def test_lateness_model_joins_its_training_lines_once(spark, small_dir, monkeypatch):
    t = {n: read_table(spark, small_dir, n) for n in ("purchase_order_header", "purchase_order_line", "supplier_master")}
    lines = lateness.delivery_lines(t["purchase_order_header"], t["purchase_order_line"], t["supplier_master"])
    passed, fit = [], lateness.Pipeline.fit
    monkeypatch.setattr(lateness.Pipeline, "fit", lambda self, rows: passed.append(rows) or fit(self, rows))
    lateness.fit_lateness_model(lines, dt.date(2024, 1, 1), dt.date(2025, 7, 1))
    assert len(passed) == 1 and "Join" not in passed[0]._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("report", ["dq_rule_counts", "dq_scorecard", "dq_period_over_period", "material_health_view"])
def test_plant_view_keys_are_sorted_in_all_shuffle_partitions(spark, small_dir, report):
    result = getattr(q, report)(spark, small_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    n = spark.conf.get("spark.sql.shuffle.partitions")
    assert re.search(rf"Exchange hashpartitioning\(material_id#\d+, {n}\), REPARTITION_BY_NUM", plan)
