"""Structured Streaming versions of the material rules, the on-time delivery
scores and the monthly delivery trends.

The jobs keep their progress in a checkpoint folder, so a stopped job
resumes where it left off: the material rules append to a Parquet sink whose
commit log makes every micro-batch land exactly once.  The delivery scores keep
running counts in the state store, the monthly trends keep their order lines in
a table.  Both republish the whole (per-supplier) result after each micro-batch,
which is idempotent if a batch is replayed.  With ``available_now`` a run processes everything present
and stops, which suits scheduled runs; without it the query keeps running.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import is_exactly
from ..operators import delivery, quality, rules
from ..plans import storage
from ..sources.tables import TABLE_SCHEMAS, conform

MATERIAL_STREAM_RULES: tuple[quality.RowRule, ...] = tuple(
    r for r in rules.DEFAULT_RULES if isinstance(r, quality.RowRule) and r.table == "material_master")

EXCEPTION_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True)
                                 for c in quality.EXCEPTION_COLUMNS])


def definition_key(rule_set: Sequence[quality.Rule] = MATERIAL_STREAM_RULES,
                   columns: Sequence[str] = (), as_of: _dt.date | None = None) -> str:
    """Text that changes whenever a stream's rules, their conditions, its date or output columns change.
    Keying checkpoint folders on it makes a changed job start from fresh
    state instead of resuming state written by an older definition."""
    parts = [f"{r.rule_id}/{r.rule_name}/{r.severity}/{r.domain}/{r.business_impact}"
             for r in rule_set]
    conditions = [str(r.condition(as_of)) for r in rule_set if isinstance(r, quality.RowRule)]
    return "|".join([*parts, *conditions, str(as_of), *columns])


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file source watches a folder.  An extract that is a single file is
    watched through a glob that matches exactly that file name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        name = p.getName()
        return f"{p.getParent().toString()}/[{name[0]}]{name[1:]}"
    return path


def _source(spark: SparkSession, path: str, table: str,
            max_files_per_trigger: int | None) -> DataFrame:
    # The schema is checked on the driver against the files present now; the
    # stream then reads with it, and new files must match it.
    declared = TABLE_SCHEMAS[table]
    present = spark.read.parquet(path)
    conform(present, table)
    reader = spark.readStream.schema(present.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(_stream_path(spark, path)), table, declared)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def start_material_dq_stream(spark: SparkSession, source_path: str, sink_path: str,
                             checkpoint_path: str, as_of: _dt.date,
                             rule_set: Sequence[quality.RowRule] = MATERIAL_STREAM_RULES,
                             available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Judge each material record as it arrives and append its exceptions.

    Only single-row rules can run on a stream: every record is judged once
    on its own values, so repeats give repeated exceptions and a later
    version adds its own without withdrawing earlier ones.
    """
    stream = _source(spark, source_path, "material_master", max_files_per_trigger)
    exceptions = quality.run_rules({"material_master": stream}, as_of, rule_set)
    writer = (exceptions.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(sink_path), available_now)


def read_exception_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The exceptions committed so far (the sink's commit log decides which
    files count)."""
    return spark.read.schema(EXCEPTION_SCHEMA).parquet(sink_path)


def start_otd_stream(spark: SparkSession, lines_path: str, po_header: DataFrame,
                     supplier_master: DataFrame, table_path: str, checkpoint_path: str,
                     min_lines: int = 3, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-supplier on-time delivery current as order lines arrive.

    Lines are joined with the (static) order headers and counted per supplier
    in the state store; after each micro-batch the counts are scored and
    ranked against the supplier master and published as the next version of
    the table, so readers always find a whole one (:mod:`mdengine.plans.storage`).
    The state holds one row per supplier, however many lines arrive.
    """
    lines = _source(spark, lines_path, "purchase_order_line", max_files_per_trigger)
    counts = delivery.supplier_line_counts(delivery.scored_lines(po_header, lines))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        scored = delivery.score_suppliers(batch, supplier_master, min_lines)
        storage.write_next(scored, table_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), available_now)


_NEVER = -(1 << 30)
"""Stands for the delivery day of a line that has not been delivered."""


LINE_KEY = ["po_number", "line_number"]
LINE_COLUMNS = [*LINE_KEY, "standing", "before"]
WHOLE_EVERY = 50
"""Every so many micro-batches all order lines are stored anew, so that no more parts than this are read at once."""


def _standing_lines(batch: DataFrame, epoch_id: int, lines_path: str) -> DataFrame:
    """The row of each order line that stands after a micro-batch, and the one that stood before.

    A part of the stored lines belongs to each micro-batch and holds those it changed, or all
    of them if it is a whole one.  It builds on the parts before its own only, so a micro-batch
    that is replayed stores the same again."""
    whole = epoch_id % WHOLE_EVERY == 0
    rows = batch.select(*LINE_KEY, F.struct("delivered_day", "promised_day").alias("row"), F.lit(True).alias("arrived"))
    if epoch_id:
        since = (epoch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
        stored = batch.sparkSession.read.parquet(*[storage.version_path(lines_path, n) for n in range(since, epoch_id)])
        if not whole:
            touched = batch.select(*[F.col(c).alias(f"_{c}") for c in LINE_KEY])
            stored = stored.join(touched, [stored[c].eqNullSafe(touched[f"_{c}"]) for c in LINE_KEY], "left_semi")
        rows = rows.union(stored.select(*LINE_KEY, "standing", F.lit(False)))
    lines = rows.groupBy(*LINE_KEY).agg(F.max("row").alias("standing"), F.max(F.when(~F.col("arrived"), F.col("row"))).alias("before"))
    changed = ~F.col("standing").eqNullSafe(F.col("before"))
    path = storage.version_path(lines_path, epoch_id)
    (lines if whole else lines.filter(changed)).select(*LINE_COLUMNS).write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.parquet(path).filter(changed)


def start_delivery_trend_stream(spark: SparkSession, lines_path: str, po_header: DataFrame, table_path: str,
                                checkpoint_path: str, available_now: bool = True,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep monthly delivery figures per supplier right while order lines arrive,
    late, repeated or corrected.

    Of the rows of one line, that with the latest delivery date stands, then that with the
    latest promise.  The standing rows are kept beside the checkpoint's own files for as long as
    the stream lives, since a correction may come at any time.  A micro-batch adds only what it
    changes to the published figures: the old row of a line leaves its month and the new one
    enters its own.  Its version is named after its number, so one that is
    replayed after a failure replaces its own result and counts nothing twice."""
    day = lambda column: F.unix_date(column)
    lines = _source(spark, lines_path, "purchase_order_line", max_files_per_trigger).select(
        "po_number", "line_number", day("promised_delivery_date").alias("promised_day"),
        F.coalesce(day("actual_delivery_date"), F.lit(_NEVER)).alias("delivered_day")).filter("promised_day is not null")
    # There may be too many orders to send all of them to every executor.
    orders = po_header.filter(~is_exactly("status", "CANCELLED")).select("po_number", "supplier_id").distinct().hint("merge")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        changed = _standing_lines(batch, epoch_id, f"{checkpoint_path}/lines")
        moved = (changed.select("po_number", "standing.*", F.lit(1).alias("lines"))
                 .union(changed.filter("before is not null").select("po_number", "before.*", F.lit(-1))))
        delivered, on_time = F.col("delivered_day") > _NEVER, F.col("delivered_day") <= F.col("promised_day")
        counts = {"lines": F.col("lines").cast("long"), "delivered": F.when(delivered, F.col("lines")).otherwise(0).cast("long"),
                  "on_time": F.when(delivered & on_time, F.col("lines")).otherwise(0).cast("long")}
        month = F.trunc(F.date_from_unix_date("promised_day"), "month")
        found = moved.join(orders, "po_number").select("supplier_id", month.alias("month"), *[c.alias(n) for n, c in counts.items()])
        if epoch_id:
            found = found.unionByName(batch.sparkSession.read.parquet(storage.version_path(table_path, epoch_id)))
        totals = found.groupBy("supplier_id", "month").agg(*[F.sum(c).alias(c) for c in counts]).filter("lines != 0")
        totals.write.mode("overwrite").parquet(storage.version_path(table_path, epoch_id + 1))

    writer = (lines.writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), available_now)


def read_delivery_trends(spark: SparkSession, table_path: str) -> DataFrame:
    """The published monthly figures with the on-time percentage; empty before the first."""
    figures = storage.read_latest(spark, table_path)
    if figures is None:
        figures = spark.createDataFrame([], "supplier_id string, month date, lines long, delivered long, on_time long")
    share = F.round(100 * F.col("on_time").cast("decimal(18,0)") / F.col("delivered"), 1)
    return figures.withColumn("otd_pct", F.when(F.col("delivered") > 0, share).cast("decimal(4,1)"))


DELIVERY_TREND_SQL = """
WITH standing AS (
  SELECT po_number, max(struct_pack(a := coalesce(actual_delivery_date, DATE '0001-01-01'), p := promised_delivery_date)) AS row
  FROM purchase_order_line GROUP BY po_number, line_number),
figures AS (
  SELECT supplier_id, CAST(date_trunc('month', row.p) AS DATE) AS month, count(*) AS lines,
         count(*) FILTER (row.a > DATE '0001-01-01') AS delivered,
         count(*) FILTER (row.a > DATE '0001-01-01' AND row.a <= row.p) AS on_time
  FROM standing JOIN (SELECT DISTINCT po_number, supplier_id FROM purchase_order_header
                      WHERE status IS DISTINCT FROM 'CANCELLED') USING (po_number)
  GROUP BY ALL)
SELECT *, CASE WHEN delivered > 0
               THEN CAST((2000 * on_time + delivered) // (2 * delivered) / 10.0 AS DECIMAL(4,1)) END AS otd_pct
FROM figures
"""

# Reference SQL (DuckDB dialect): the final content of the material exception
# sink -- the single-row material rules over the whole table.
MATERIAL_DQ_STREAM_SQL = "\nUNION ALL\n".join(
    f"SELECT rule_id, rule_name, severity, 'Material' AS domain, entity_id, detail, "
    f"{rules._sql_text(r.business_impact)} AS business_impact FROM ({rules.RULE_SQL[r.rule_id]}) s"
    for r in MATERIAL_STREAM_RULES)
