"""Standard cost of assemblies, built up from their components."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, materialize_counted
from .bom import effective_headers
from .purchasing import latest_values


def chosen_boms(header: DataFrame, item: DataFrame, as_of: _dt.date) -> DataFrame:
    """The one BOM that each material is costed by: effective, with items, of the
    smallest usage, then the latest start, then the smallest number."""
    order = F.struct("bom_usage", (-F.unix_date("valid_from")).alias("age"), "bom_number")
    return (effective_headers(header, as_of)
            .join(item.select("bom_number").distinct(), "bom_number", "left_semi")
            .groupBy(F.col("parent_material").alias("material_id"))
            .agg(F.min(order)["bom_number"].alias("bom_number")))


def standard_costs(header: DataFrame, item: DataFrame, materials: DataFrame, as_of: _dt.date) -> DataFrame:
    """Cost of every assembly from its components' latest costs, beside its recorded one.

    Assemblies are costed in rounds, each once all its components are; there are
    as many rounds as levels.  Those that contain themselves, and all above them,
    are never ready and have no cost.  Missing quantities and costs count as 0."""
    boms = materialize(chosen_boms(header, item, as_of), "cost-boms")
    recorded = materialize(latest_values(materials, "standard_cost_usd"), "cost-recorded")
    assemblies = boms.select(F.col("material_id").alias("component"), F.lit(True).alias("built"))
    prices = recorded.select(F.col("material_id").alias("component"), F.col("standard_cost_usd").cast("double").alias("price"))
    parts = (item.select("bom_number", "item_number", F.col("component_material").alias("component"), "quantity").distinct()
             .join(boms, "bom_number").join(assemblies, "component", "left").join(prices, "component", "left")
             .select("material_id", "component", F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
                     F.when(F.col("built").isNull(), F.coalesce("price", F.lit(0.0))).alias("cost"),
                     F.lit(0).alias("below")))
    parts, left = materialize_counted(parts, "cost-parts")
    done = None
    while left["rows"]:
        ready, found = materialize_counted(
            parts.groupBy("material_id").agg(
                F.count_if(F.col("cost").isNull()).alias("missing"), (F.max("below") + 1).alias("levels"),
                F.sum(F.col("quantity") * F.col("cost")).alias("built_cost_usd"))
            .filter("missing = 0").drop("missing"), "cost-ready")
        done = ready if done is None else done.union(ready)
        if not found["rows"]:
            break
        news = ready.select(F.col("material_id").alias("component"), F.col("built_cost_usd").alias("new_cost"),
                            F.col("levels").alias("new_levels"))
        parts, left = materialize_counted(
            parts.join(ready, "material_id", "left_anti").join(news, "component", "left")
            .select("material_id", "component", "quantity", F.coalesce("cost", "new_cost").alias("cost"),
                    F.coalesce("new_levels", "below").alias("below")), "cost-parts")
    if done is None:
        done = boms.select("material_id", F.lit(None).cast("int").alias("levels"), F.lit(None).cast("double").alias("built_cost_usd"))
    recorded_cost = F.col("standard_cost_usd").cast("double")
    return (boms.join(done, "material_id", "left").join(recorded, "material_id", "left")
            .select("material_id", "bom_number", "levels", "built_cost_usd", "standard_cost_usd",
                    F.when(recorded_cost != 0, F.col("built_cost_usd") / recorded_cost).alias("cost_ratio")))
