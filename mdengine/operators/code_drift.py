"""Codes that newly appear in the raw extracts or are no longer used."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODE_COLUMNS = {
    "material_master": ("last_changed_date", ["material_type", "uom", "lifecycle_status", "procurement_type",
                                              "mrp_controller", "country_of_origin"]),
    "supplier_master": ("created_date", ["country", "currency", "payment_terms", "risk_category"]),
    "purchase_order_header": ("po_date", ["plant", "currency", "status"]),
}
"""Per table, the date that places a row in time, and the columns that hold codes."""


def code_drift(tables: Mapping[str, DataFrame], since: _dt.date) -> DataFrame:
    """How often each code occurs before ``since`` and from then on.

    One row per table, column and value, null and the empty text included.  ``change``
    is ``NEW`` for codes without earlier rows, ``GONE`` for those without recent ones,
    else ``KEPT``.  Rows without a date count as earlier.  Each table is read once, and
    counts are combined before the shuffle, so a code on most rows costs no more."""
    def counted(table: str, dated: str, columns: list[str]) -> DataFrame:
        codes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("code")) for c in columns])
        recent = F.coalesce(F.col("dated") >= F.lit(since), F.lit(False))
        return (tables[table].select(F.col(dated).alias("dated"), F.inline(codes))
                .groupBy(F.lit(table).alias("table_name"), "column_name", "code")
                .agg(F.count_if(~recent).alias("earlier_rows"), F.count_if(recent).alias("recent_rows"),
                     F.min("dated").alias("first_used"), F.max("dated").alias("last_used")))
    found = reduce(DataFrame.unionByName, (counted(t, *columns) for t, columns in CODE_COLUMNS.items()))
    return found.withColumn("change", F.when(F.col("earlier_rows") == 0, "NEW").when(F.col("recent_rows") == 0, "GONE")
                            .otherwise("KEPT"))


# Reference SQL (DuckDB dialect), for codes that are new since 2024.
CODE_DRIFT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS code,
       count(*) FILTER ({dated} IS NULL OR {dated} < DATE '2024-01-01') AS earlier_rows,
       count(*) FILTER ({dated} >= DATE '2024-01-01') AS recent_rows, min({dated}) AS first_used, max({dated}) AS last_used,
       CASE WHEN earlier_rows = 0 THEN 'NEW' WHEN recent_rows = 0 THEN 'GONE' ELSE 'KEPT' END AS change
FROM {table} GROUP BY {column}""" for table, (dated, columns) in CODE_COLUMNS.items() for column in columns)
