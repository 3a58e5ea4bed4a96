"""Merging duplicate suppliers: which record survives, and what moves to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import blank


def surviving_records(suppliers: DataFrame, clusters: DataFrame, checked: DataFrame) -> DataFrame:
    """``cluster_id, survivor_id, tax_id, payment_terms`` of each cluster that may be merged.

    The oldest member survives; a missing creation date counts as the youngest, and ties go to
    the smaller id.  The other columns each take the first value in that order that is not blank.
    Clusters whose members have different owners (see :func:`.ownership.check_clusters`) are left out."""
    sound = checked.filter("verdict != 'CONTRADICTED'")
    members = suppliers.join(clusters.join(sound, "cluster_id", "left_semi"), "supplier_id")
    order = [F.col("created_date").isNull().alias("undated"), F.col("created_date"), F.col("supplier_id")]

    def first_filled(name: str) -> Column:
        return F.min(F.when(~blank(name), F.struct(*order, F.col(name).alias("value"))))["value"].alias(name)
    return members.groupBy("cluster_id").agg(
        F.min(F.struct(*order))["supplier_id"].alias("survivor_id"), first_filled("tax_id"), first_filled("payment_terms"))


def cross_reference(clusters: DataFrame, survivors: DataFrame) -> DataFrame:
    """``supplier_id, survivor_id`` of every supplier that is merged into another one."""
    return (clusters.join(survivors, "cluster_id").filter("supplier_id != survivor_id")
            .select("supplier_id", "survivor_id"))


def merged_suppliers(suppliers: DataFrame, survivors: DataFrame, merged: DataFrame) -> DataFrame:
    """The supplier table without merged records, and with the survivors' gaps filled."""
    filled = survivors.select(F.col("survivor_id").alias("supplier_id"), F.col("tax_id").alias("_tax"),
                              F.col("payment_terms").alias("_terms"))
    return (suppliers.join(merged, "supplier_id", "left_anti").join(filled, "supplier_id", "left")
            .withColumns({"tax_id": F.coalesce("_tax", "tax_id"), "payment_terms": F.coalesce("_terms", "payment_terms")})
            .select(*suppliers.columns))


def moved_orders(po_header: DataFrame, merged: DataFrame) -> DataFrame:
    """All orders, those of merged suppliers under the survivor's id."""
    return (po_header.join(merged, "supplier_id", "left")
            .withColumn("supplier_id", F.coalesce("survivor_id", "supplier_id")).select(*po_header.columns))


def merge_report(survivors: DataFrame, merged: DataFrame, po_header: DataFrame) -> DataFrame:
    """Per surviving supplier: how many records and orders it takes over."""
    gone = merged.groupBy("survivor_id").agg(F.count(F.lit(1)).alias("merged_suppliers"))
    moved = (po_header.select("po_number", "supplier_id").join(merged, "supplier_id")
             .groupBy("survivor_id").agg(F.count_distinct("po_number").alias("orders_moved")))
    none = F.lit(0).cast("long")
    return survivors.join(gone, "survivor_id", "left").join(moved, "survivor_id", "left").select(
        "survivor_id", F.coalesce("merged_suppliers", none).alias("merged_suppliers"), "tax_id", "payment_terms",
        F.coalesce("orders_moved", none).alias("orders_moved"))
