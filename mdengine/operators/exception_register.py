"""A register of when material exceptions appeared and were resolved.

Every version of a material is judged by the material rules.  An entry is an
unbroken run of versions that break a rule; the version after it resolves it.

The register is kept up to date by fingerprints of each material's judged
versions.  Only materials whose fingerprint differs from the last run's are
worked out anew, whatever the cause: new, changed or deleted rows of the
material itself or of its plant views.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import quality, rules

REGISTER_COLUMNS = ["rule_id", "severity", "material_id", "opened_on", "resolved_on"]


def judged_versions(materials: DataFrame, plant_view: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per material and change date, the ids of the rules that any of its rows breaks.

    Plant views have no dates and count as they stand for every version."""
    planned = plant_view.select("material_id").distinct().withColumn("_planned", F.lit(True))
    broken = {r.rule_id: r.condition(as_of) for r in rules.DEFAULT_RULES
              if isinstance(r, quality.RowRule) and r.table == "material_master"}
    broken["MAT-005"] = rules.active_status() & F.col("_planned").isNull()
    flags = {rule: F.max(F.coalesce(condition, F.lit(False))) for rule, condition in sorted(broken.items())}
    return (materials.join(planned, "material_id", "left").groupBy("material_id", "last_changed_date")
            .agg(F.array_compact(F.array(*[F.when(flag, F.lit(rule)) for rule, flag in flags.items()])).alias("broken")))


def fingerprints(versions: DataFrame) -> DataFrame:
    """One hash per material over all its versions and the rules they break."""
    version = F.struct("last_changed_date", "broken")
    return versions.groupBy("material_id").agg(F.xxhash64(F.sort_array(F.collect_list(version))).alias("fingerprint"))


def open_and_resolved(versions: DataFrame) -> DataFrame:
    """The register's entries for the given versions.

    A material has one version a day at most, so its windows stay small."""
    of_rule = Window.partitionBy("material_id", "rule_id").orderBy("last_changed_date")
    every = F.array(*[F.lit(r) for r in sorted(rules.RULES_BY_ID) if r.startswith("MAT-")])
    once_broken = versions.groupBy("material_id").agg(F.array_distinct(F.flatten(F.collect_list("broken"))).alias("ever"))
    judged = versions.join(once_broken, "material_id").select(
        "material_id", "last_changed_date", "broken", F.explode(F.array_intersect(every, "ever")).alias("rule_id"))
    breaks = F.array_contains("broken", F.col("rule_id"))
    judged = judged.withColumns({
        "breaks": breaks, "before": F.lag(breaks, 1, False).over(of_rule),
        "resolved_on": F.min(F.when(~breaks, F.col("last_changed_date"))).over(of_rule.rowsBetween(1, Window.unboundedFollowing))})
    severity = F.create_map(*[F.lit(v) for r in rules.RULES_BY_ID.values() for v in (r.rule_id, r.severity)])
    return (judged.filter("breaks and not before").withColumn("severity", severity[F.col("rule_id")])
            .withColumnRenamed("last_changed_date", "opened_on").select(*REGISTER_COLUMNS))


def changed_materials(known: DataFrame, current: DataFrame) -> DataFrame:
    """Ids of materials whose fingerprint is new, different or gone."""
    known = known.withColumnRenamed("fingerprint", "known")
    return (current.join(known, "material_id", "full").filter(~F.col("fingerprint").eqNullSafe(F.col("known")))
            .select("material_id"))


def updated_register(register: DataFrame, versions: DataFrame, changed: DataFrame) -> DataFrame:
    """The register with the entries of changed materials replaced."""
    return register.join(changed, "material_id", "left_anti").select(*REGISTER_COLUMNS).unionByName(
        open_and_resolved(versions.join(changed, "material_id", "left_semi")))
