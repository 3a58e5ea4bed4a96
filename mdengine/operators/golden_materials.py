"""One golden record per material from the records of several systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import VALID_UOMS, blank, in_values

MAIN_SYSTEM = "ERP_MAIN"

# Lifecycle states of the other systems and the statuses they stand for.
STATES = {"In Work": "PROTOTYPE", "Released": "ACTIVE", "On Hold": "BLOCKED", "Obsolete": "OBSOLETE"}

ATTRIBUTES = ("description", "uom", "status", "std_cost")


def conform_records(materials: DataFrame, others: DataFrame) -> DataFrame:
    """The records of all systems in one form.

    Keys and units lose surrounding spaces and are upper-cased; unknown units,
    unknown states and blank descriptions become null."""
    state = F.coalesce(*[F.when(F.col("state") == name, status) for name, status in STATES.items()])
    every = materials.select(
        F.lit(MAIN_SYSTEM).alias("source_system"), F.col("material_id").alias("part_number"),
        F.col("material_id").alias("mat_id"), "description", "uom", F.col("lifecycle_status").alias("status"),
        F.col("standard_cost_usd").alias("std_cost"), F.col("last_changed_date").alias("changed"),
    ).unionByName(others.select(
        "source_system", "part_number", F.col("erp_material_id").alias("mat_id"), F.col("title").alias("description"),
        F.col("unit").alias("uom"), state.alias("status"), F.col("unit_cost_usd").alias("std_cost"),
        F.col("modified_on").alias("changed")))
    unit = F.upper(F.trim("uom"))
    return every.withColumns({"mat_id": F.upper(F.trim("mat_id")), "uom": F.when(in_values(unit, VALID_UOMS), unit),
                              "description": F.when(~blank("description"), F.col("description"))})


def _newest(name: str) -> Column:
    """The latest value that is not null; ties go to the main system, then by system and value."""
    order = F.struct(F.coalesce(-F.unix_date("changed"), F.lit(2**31 - 1)).alias("age"),
                     (F.col("source_system") != MAIN_SYSTEM).alias("other"), "source_system", F.col(name).alias("value"))
    return F.min(F.when(F.col(name).isNotNull(), order))["value"].alias(name)


def has_key() -> Column:
    return ~blank("mat_id")


def golden_records(records: DataFrame) -> DataFrame:
    """One row per material; each attribute is its newest known value in any system."""
    return records.filter(has_key()).groupBy("mat_id").agg(
        *[_newest(name) for name in ATTRIBUTES],
        F.size(F.collect_set("source_system")).cast("long").alias("source_count"))


def cross_reference(records: DataFrame) -> DataFrame:
    """Which part numbers of which systems each golden record stands for."""
    return records.filter(has_key()).select("mat_id", "source_system", "part_number").distinct()


def quarantined(records: DataFrame) -> DataFrame:
    """Records that name no material."""
    return records.filter(~has_key())
