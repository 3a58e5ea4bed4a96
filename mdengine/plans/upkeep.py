"""Jobs that bring stored results up to date instead of making them anew."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bom, exception_register
from ..session import materialize
from .release import Release, read_manifest, read_released

EDGE = ["bom_number", "parent_material", "component_material", "quantity", "is_phantom"]


def update_exception_register(materials: DataFrame, plant_view: DataFrame, base_dir: str, as_of: _dt.date,
                              run_ts: _dt.datetime) -> DataFrame:
    """Bring the exception register under ``base_dir`` up to date and return it.

    The register and the fingerprints it goes by are published together, so a run
    that stops leaves both as they were.  If no material changed, nothing is written."""
    spark = materials.sparkSession
    versions = materialize(exception_register.judged_versions(materials, plant_view, as_of), "register-versions")
    prints = exception_register.fingerprints(versions)
    stored = read_released(spark, base_dir)
    if stored:
        changed = materialize(exception_register.changed_materials(stored["fingerprints"], prints), "register-changed")
        if changed.isEmpty():
            return stored["register"]
        register = exception_register.updated_register(stored["register"], versions, changed)
    else:
        register = exception_register.open_and_resolved(versions)
    release = Release(spark, base_dir)
    saved = release.save("register", register)
    release.save("fingerprints", prints)
    release.commit(run_ts)
    return saved


def store_explosion(header: DataFrame, item: DataFrame, base_dir: str, day: _dt.date, run_ts: _dt.datetime,
                    max_depth: int = 5) -> None:
    """Store the BOM explosion of one day, with the edges it came from."""
    release = Release(header.sparkSession, base_dir)
    edges = release.save("edges", bom.effective_edges(header, item, day).select(*EDGE))
    release.save("paths-0", bom.explode(edges, max_depth))
    release.save("renewed", header.sparkSession.createDataFrame([], "root_material string, part int"))
    release.commit(run_ts)


def read_explosion(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored explosion: of each root, the paths that were stored last."""
    stored = read_released(spark, base_dir)
    renewed = stored["renewed"]
    parts = sorted((int(name.split("-")[1]), paths) for name, paths in stored.items() if name.startswith("paths-"))
    found = parts[0][1].join(renewed, "root_material", "left_anti")
    for part, paths in parts[1:]:
        found = found.unionByName(paths.join(renewed.filter(F.col("part") == part), "root_material", "left_semi"))
    return found.select(*bom.PATH_COLUMNS)


def _per_component(paths: DataFrame) -> DataFrame:
    return paths.groupBy("root_material", "component_material").agg(
        F.count(F.lit(1)).alias("paths"), F.coalesce(F.sum("extended_qty"), F.lit(0)).cast("decimal(38,6)").alias("qty"))


def _compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Components of each root whose number of paths or quantity differs."""
    keys = ["root_material", "component_material"]
    columns = [f"{c}_{side}" for c in ("paths", "qty") for side in ("before", "after")]
    sides = [side.withColumnsRenamed({"paths": f"paths_{name}", "qty": f"qty_{name}"})
             for side, name in ((before, "before"), (after, "after"))]
    zero = {"paths": F.lit(0).cast("long"), "qty": F.lit(0).cast("decimal(38,6)")}
    both = sides[0].join(sides[1], keys, "full").select(
        *keys, *[F.coalesce(c, zero[c.split("_")[0]]).alias(c) for c in columns])
    return both.filter("paths_before != paths_after or qty_before != qty_after")


def refresh_explosion(header: DataFrame, item: DataFrame, base_dir: str, day: _dt.date, run_ts: _dt.datetime,
                      max_depth: int = 5) -> DataFrame:
    """Bring the stored explosion to another day and return what changed per root and component.

    Only roots at or above a parent whose edges differ are exploded again.  Their paths are
    stored beside the earlier ones, whose files stay as they are."""
    spark = header.sparkSession
    stored, manifest = read_released(spark, base_dir), read_manifest(spark, base_dir)
    release = Release(spark, base_dir)
    edges = release.save("edges", bom.effective_edges(header, item, day).select(*EDGE))
    # Edges are compared with their number, as repeated ones repeat paths.
    signed = edges.withColumn("n", F.lit(1)).unionByName(stored["edges"].withColumn("n", F.lit(-1)))
    parents = materialize(signed.groupBy(*EDGE).agg(F.sum("n").alias("n")).filter("n != 0")
                          .select("parent_material").distinct(), "refresh-parents")
    roots = parents.withColumnRenamed("parent_material", "root_material")
    if max_depth > 1:
        above = bom.containing_roots(parents.select(F.lit("").alias("origin"), F.col("parent_material").alias("material")),
                                     edges.unionByName(stored["edges"]), max_depth - 1)
        roots = roots.union(above.select("root_material")).distinct()
    roots = materialize(roots, "refresh-roots")
    names = [row.output_name for row in manifest.collect() if row.output_name.startswith("paths-")]
    part = 1 + max(int(name.split("-")[1]) for name in names)
    paths = release.save(f"paths-{part}", bom.explode(edges, max_depth, roots=roots))
    before = read_explosion(spark, base_dir).join(roots, "root_material", "left_semi")
    changes = release.save("changes", _compare(_per_component(before), _per_component(paths)))
    release.save("renewed", stored["renewed"].join(roots, "root_material", "left_anti")
                 .unionByName(roots.withColumn("part", F.lit(part))))
    release.keep(names)
    release.commit(run_ts)
    return changes
