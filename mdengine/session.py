"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder.  Lineage cuts and job outputs go under
the folder the cluster names in ``spark.checkpoint.dir``; a caller may point job
outputs elsewhere with ``mdengine.output.dir``.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "mdengine.output.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

log = logging.getLogger(__name__)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session uses a folder under its warehouse
    directory.  A cluster has no such folder that all its machines are sure to
    see, so there the setting is required.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        value = warehouse.rstrip("/") + "/_mdengine_checkpoints"
        log.warning("spark.checkpoint.dir is not set; using %s", value)
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``mdengine.output.dir`` or a folder below
    the checkpoint folder."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/mdengine-output"


def scoped_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable per-job, per-input folder, so that reruns over the same input
    reuse (and replace) their own outputs and state."""
    digest = hashlib.sha1("\0".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}-{digest}"


def build_session(master: str = "local[*]", app_name: str = "mdengine",
                  shuffle_partitions: int = 8,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins at run time: it turns a join into a
    broadcast only when the measured side is below the threshold, coalesces
    small shuffle partitions and splits skewed ones.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_path(spark: SparkSession, tag: str) -> str:
    """A fresh folder under the checkpoint folder for one intermediate table."""
    return f"{checkpoint_dir(spark)}/mdengine-stage/{uuid.uuid4().hex}-{tag}"


def materialize(df: DataFrame, tag: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    ``codec`` names a Parquet compression other than the session's.

    This cuts the lineage of iterative jobs (each step's plan stays one join
    deep, however many steps ran before), a lost executor never forces earlier
    steps to rerun, and adaptive execution sees the real size of the table
    when it chooses join strategies.  The folders are left for the cluster's
    checkpoint cleanup, since the returned DataFrame reads from them.
    """
    return materialize_counted(df, tag, codec=codec)[0]


def materialize_counted(df: DataFrame, tag: str,
                        metrics: dict[str, Column] | None = None,
                        codec: str | None = None) -> tuple[DataFrame, dict]:
    """:func:`materialize`, also returning aggregates observed while writing.

    ``metrics`` maps names to aggregate columns (``rows`` -- the row count --
    is always included).  They are computed by the write job itself, so
    asking whether a step produced anything costs no extra job.
    """
    spark = df.sparkSession
    path = scratch_path(spark, tag)
    observation = Observation(f"materialize-{tag}-{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"),
                          *[c.alias(name) for name, c in (metrics or {}).items()])
    # Once the table is written, nothing needs the shuffles that led to it.
    kept = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        observed.write.mode("overwrite").parquet(path, compression=codec)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, kept)
    return spark.read.schema(df.schema).parquet(path), observation.get
