"""Corporate groups: who ultimately owns a supplier, and what follows from it.

Owners are followed by doubling: after each round every company points twice as
far up, so chains of any length settle in a few joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_exactly
from ..session import materialize_counted


def ultimate_owners(ownership: DataFrame) -> DataFrame:
    """``company_id, group_id`` of every company that has an owner.

    The group is the company at the end of the chain of owners.  Where owners
    run in a circle, it is the circle's smallest id."""
    owned = (ownership.filter("parent_company_id != ''").groupBy("company_id")
             .agg(F.min("parent_company_id").alias("at")).withColumn("lowest", F.col("at")))
    owned, seen = materialize_counted(owned, "owners")
    steps, open_rows = 1, seen["rows"]
    # A chain or circle that is still open is no longer than the open rows are many.
    while steps < 2 * open_rows:
        above = owned.select(F.col("company_id").alias("at"), F.col("at").alias("next"),
                             F.col("lowest").alias("next_lowest"))
        owned, seen = materialize_counted(
            owned.join(above, "at", "left").select(
                "company_id", F.coalesce("next", "at").alias("at"),
                F.least("lowest", "next_lowest").alias("lowest"), F.col("next").isNotNull().alias("open")),
            "owners", {"open": F.count_if("open")})
        steps, open_rows = 2 * steps, seen["open"]
    circles = owned.select(F.col("company_id").alias("at"), F.col("lowest").alias("circle"))
    return owned.join(circles, "at", "left").select("company_id", F.coalesce("circle", "at").alias("group_id"))


def group_spend(ownership: DataFrame, po_header: DataFrame, po_line: DataFrame) -> DataFrame:
    """Suppliers, order lines and spend per corporate group.

    Cancelled orders are left out and repeats of a line count once.  Spend is
    added up per supplier before it meets the owners."""
    orders = po_header.filter(~is_exactly("status", "CANCELLED")).select("po_number", "supplier_id").distinct()
    lines = po_line.select("po_number", "line_number", "material_id", "quantity_ordered", "unit_price_usd").distinct()
    value = F.coalesce(F.col("quantity_ordered") * F.col("unit_price_usd"), F.lit(0).cast("decimal(24,2)"))
    spend = lines.join(orders, "po_number").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(value).alias("spend"))
    groups = ultimate_owners(ownership).withColumnRenamed("company_id", "supplier_id")
    return (spend.join(groups, "supplier_id", "left")
            .groupBy(F.coalesce("group_id", "supplier_id").alias("group_id"))
            .agg(F.count(F.lit(1)).alias("suppliers"), F.sum("lines").alias("order_lines"),
                 F.sum("spend").cast("decimal(38,2)").alias("spend_usd")))


def check_clusters(clusters: DataFrame, ownership: DataFrame) -> DataFrame:
    """Whether ownership speaks for or against merging each cluster of duplicate suppliers.

    ``CONTRADICTED``: members belong to different groups.  ``CONFIRMED``: all
    belong to one.  ``UNKNOWN``: too few have a known owner to tell."""
    groups = ultimate_owners(ownership).withColumnRenamed("company_id", "supplier_id")
    found = (clusters.filter("cluster_size > 1").join(groups, "supplier_id", "left")
             .groupBy("cluster_id", "cluster_size")
             .agg(F.count("group_id").alias("owned_members"), F.count_distinct("group_id").alias("groups")))
    verdict = (F.when(F.col("groups") > 1, "CONTRADICTED")
               .when((F.col("groups") == 1) & (F.col("owned_members") == F.col("cluster_size")), "CONFIRMED")
               .otherwise("UNKNOWN"))
    return found.withColumn("verdict", verdict)
