"""Supplier on-time delivery (OTD) scoring.

Order lines are counted per supplier before they meet the supplier master:
the line-to-header join is on the order number (spread evenly), and the
per-supplier counts combine map-side, so a supplier that receives a large
share of all orders is no hot spot.  Only one row per supplier meets the
master, and the worst-first rank runs over the few distinct percentages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_exactly, pct_tenths
from .ranking import rank_by_value

OTD_COLUMNS = ["supplier_id", "supplier_name", "risk_category", "total_po_lines",
               "on_time_lines", "not_delivered", "otd_pct", "otd_rank_worst_first"]


def scored_lines(po_header: DataFrame, po_line: DataFrame) -> DataFrame:
    """Order lines of orders that are not exactly ``CANCELLED`` (null, empty
    and lower-case statuses count as open), with the order's supplier.  A
    header repeated k times counts its lines k times."""
    heads = (po_header.filter(~is_exactly("status", "CANCELLED"))
             .select("po_number", "supplier_id"))
    lines = po_line.select("po_number", "promised_delivery_date", "actual_delivery_date")
    return lines.join(heads, "po_number")


COUNT_COLUMNS = ("total_po_lines", "on_time_lines", "not_delivered")


def supplier_line_counts(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per supplier id (and the extra keys ``by``): lines, on-time lines
    (delivered on or before the promise) and undelivered lines."""
    on_time = F.col("actual_delivery_date") <= F.col("promised_delivery_date")
    return lines.groupBy("supplier_id", *by).agg(
        F.count(F.lit(1)).alias("total_po_lines"),
        F.count_if(F.coalesce(on_time, F.lit(False))).alias("on_time_lines"),
        F.count_if(F.col("actual_delivery_date").isNull()).alias("not_delivered"))


def _attach_suppliers(counts: DataFrame, suppliers: DataFrame,
                      by: tuple[str, ...] = ()) -> DataFrame:
    """Counts per (supplier id, name, risk and ``by``): each count row meets
    every master row of its supplier, as the line rows would."""
    sups = suppliers.select("supplier_id", "supplier_name", "risk_category")
    return (counts.join(sups, "supplier_id")
            .groupBy("supplier_id", "supplier_name", "risk_category", *by)
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]))


def score_suppliers(counts: DataFrame, suppliers: DataFrame, min_lines: int = 3,
                    undelivered_as_late: bool = False) -> DataFrame:
    """OTD per (supplier id, name, risk) from per-supplier counts.

    ``otd_pct`` = 100 * on-time / (lines - undelivered), half-up to one
    decimal, null on a zero divisor.  With ``undelivered_as_late`` the
    divisor is all lines and ``not_delivered`` reads 0.  Suppliers with fewer
    than ``min_lines`` lines are dropped before ranking worst first (nulls
    first; ties share a rank).
    """
    per = _attach_suppliers(counts, suppliers)
    if undelivered_as_late:
        per = per.withColumn("not_delivered", F.lit(0).cast("long"))
    per = (per.filter(F.col("total_po_lines") >= min_lines)
           .withColumn("otd_pct", pct_tenths(
               "on_time_lines", F.col("total_po_lines") - F.col("not_delivered"))))
    return rank_by_value(per, "otd_pct", "otd_rank_worst_first").select(*OTD_COLUMNS)


def supplier_otd(po_header: DataFrame, po_line: DataFrame, suppliers: DataFrame,
                 min_lines: int = 3, undelivered_as_late: bool = False) -> DataFrame:
    """On-time delivery per supplier, ranked worst first."""
    counts = supplier_line_counts(scored_lines(po_header, po_line))
    return score_suppliers(counts, suppliers, min_lines, undelivered_as_late)


def monthly_otd(po_header: DataFrame, po_line: DataFrame, suppliers: DataFrame) -> DataFrame:
    """On-time delivery per supplier and calendar month of the promised date:
    the same pairing, counts and percentage as :func:`supplier_otd`, without
    the minimum-lines filter or the rank, so a trend shows month by month.
    Lines are counted per (supplier id, month) before they meet the master."""
    lines = scored_lines(po_header, po_line).withColumn(
        "promised_month", F.trunc("promised_delivery_date", "month"))
    per = _attach_suppliers(supplier_line_counts(lines, ("promised_month",)), suppliers,
                            ("promised_month",))
    return per.withColumn("otd_pct", pct_tenths(
        "on_time_lines", F.col("total_po_lines") - F.col("not_delivered")))


def worst_suppliers(otd: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` worst-ranked suppliers, ties by id, name and risk."""
    return (otd.orderBy("otd_rank_worst_first", "supplier_id", "supplier_name", "risk_category")
            .limit(k))


def in_full_on_time(po_header: DataFrame, po_line: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per supplier: order lines delivered in full and on time, in full but late, in
    part, or not at all, by their goods receipts less reversals.

    Repeated lines and receipts count once; cancelled orders are left out.
    ``otif_pct`` is the share of the delivered lines that came in full and on time."""
    orders = po_header.filter(~is_exactly("status", "CANCELLED")).select("po_number", "supplier_id").distinct()
    lines = po_line.groupBy("po_number", "line_number").agg(
        F.max("quantity_ordered").alias("ordered"), F.max("promised_delivery_date").alias("promised"))
    moved = F.when(F.col("movement_type") == "101", F.col("quantity")).when(
        F.col("movement_type") == "102", -F.col("quantity"))
    posted = receipts.dropDuplicates(["receipt_number"]).select("po_number", "line_number", "posting_date",
                                                                moved.cast("long").alias("moved"))
    total = lambda quantity: F.coalesce(F.sum(quantity), F.lit(0))
    received = (lines.join(posted, ["po_number", "line_number"], "left").groupBy("po_number", "line_number").agg(
        F.first("ordered").alias("ordered"), total("moved").alias("received"),
        total(F.when(F.col("posting_date") <= F.col("promised"), F.col("moved"))).alias("in_time")))
    kind = (F.when((F.col("received") >= F.col("ordered")) & (F.col("in_time") >= F.col("ordered")), "full_on_time")
            .when(F.col("received") >= F.col("ordered"), "full_late")
            .when(F.col("received") > 0, "partial").otherwise("not_received"))
    kinds = ("full_on_time", "full_late", "partial", "not_received")
    counted = received.withColumn("kind", kind).join(orders, "po_number").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_lines"), *[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    return counted.withColumn("otif_pct", pct_tenths("full_on_time", F.col("total_lines") - F.col("not_received")))


# Reference SQL (DuckDB dialect) for the scored suppliers.  Percentages are
# computed in integers: round-half-up(1000 * a / b) / 10 = (2000a + b) // 2b / 10.
_OTD_SQL_TEMPLATE = """
WITH g AS (
  SELECT s.supplier_id, s.supplier_name, s.risk_category,
         CAST(count(*) AS BIGINT) AS total_po_lines,
         CAST(count(*) FILTER (WHERE l.actual_delivery_date <= l.promised_delivery_date)
              AS BIGINT) AS on_time_lines,
         CAST({not_delivered} AS BIGINT) AS not_delivered
  FROM purchase_order_line l
  JOIN purchase_order_header h ON h.po_number = l.po_number
  JOIN supplier_master s ON s.supplier_id = h.supplier_id
  WHERE h.status IS NULL OR h.status <> 'CANCELLED'
  GROUP BY s.supplier_id, s.supplier_name, s.risk_category
  HAVING count(*) >= 3),
p AS (
  SELECT *, CASE WHEN total_po_lines - not_delivered > 0 THEN
           CAST(((2000 * on_time_lines + (total_po_lines - not_delivered))
                 // (2 * (total_po_lines - not_delivered))) AS DECIMAL(5,0)) / 10 END AS pct
  FROM g)
SELECT supplier_id, supplier_name, risk_category, total_po_lines, on_time_lines, not_delivered,
       CAST(pct AS DECIMAL(4,1)) AS otd_pct,
       CAST(rank() OVER (ORDER BY pct ASC NULLS FIRST) AS INTEGER) AS otd_rank_worst_first
FROM p
"""

SUPPLIER_OTD_SQL = _OTD_SQL_TEMPLATE.format(
    not_delivered="count(*) FILTER (WHERE l.actual_delivery_date IS NULL)")
SUPPLIER_OTD_REFERENCE_MODE_SQL = _OTD_SQL_TEMPLATE.format(not_delivered="0")
SUPPLIER_WORST_OTD_SQL = f"""
SELECT * FROM ({SUPPLIER_OTD_SQL}) o
ORDER BY otd_rank_worst_first, supplier_id, supplier_name, risk_category LIMIT 10
"""

MONTHLY_OTD_SQL = """
WITH g AS (
  SELECT s.supplier_id, s.supplier_name, s.risk_category,
         CAST(date_trunc('month', l.promised_delivery_date) AS DATE) AS promised_month,
         CAST(count(*) AS BIGINT) AS total_po_lines,
         CAST(count(*) FILTER (WHERE l.actual_delivery_date <= l.promised_delivery_date)
              AS BIGINT) AS on_time_lines,
         CAST(count(*) FILTER (WHERE l.actual_delivery_date IS NULL) AS BIGINT) AS not_delivered
  FROM purchase_order_line l
  JOIN purchase_order_header h ON h.po_number = l.po_number
  JOIN supplier_master s ON s.supplier_id = h.supplier_id
  WHERE h.status IS NULL OR h.status <> 'CANCELLED'
  GROUP BY ALL)
SELECT *, CASE WHEN total_po_lines - not_delivered > 0 THEN
         CAST(CAST(((2000 * on_time_lines + (total_po_lines - not_delivered))
               // (2 * (total_po_lines - not_delivered))) AS DECIMAL(5,0)) / 10 AS DECIMAL(4,1))
       END AS otd_pct
FROM g
"""
