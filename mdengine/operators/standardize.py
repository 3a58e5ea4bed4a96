"""Standardization of raw material and supplier records: conformed names,
boolean flags, code labels, unit validity, lineage and a change fingerprint.

Each function is one projection over its input -- no shuffle, one row out per
row in -- so it fuses into the scan's generated code.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (MATERIAL_TYPE_LABELS, PROCUREMENT_TYPE_LABELS, VALID_UOMS,
                                 flag_to_boolean, in_values, map_codes, record_hash)

SOURCE_SYSTEM = "ERP_MAIN"

# Raw material column -> conformed name, in output order.
MATERIAL_NAMES = {
    "material_id": "mat_id", "material_type": "mat_type", "description": "description",
    "uom": "uom", "lifecycle_status": "status", "lead_time_days": "lead_time_days",
    "lot_size": "lot_size", "safety_stock": "safety_stock", "reorder_point": "reorder_point",
    "standard_cost_usd": "std_cost", "procurement_type": "proc_type",
    "mrp_controller": "planner", "hazmat_flag": "is_hazmat",
    "country_of_origin": "origin_country", "batch_tracking": "batch_flag",
    "created_date": "created_date", "last_changed_date": "last_changed_date",
}

# Raw supplier column -> conformed name, in output order.
SUPPLIER_NAMES = {
    "supplier_id": "sup_id", "supplier_name": "sup_name", "supplier_site": "site",
    "country": "country", "tax_id": "tax_id", "payment_terms": "payment_terms",
    "currency": "currency", "risk_category": "risk_cat", "certified": "certified",
    "single_source_flag": "is_single_source", "active": "active",
    "created_date": "created_date",
}


def conform_names(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to conformed names."""
    return df.withColumnsRenamed(dict(mapping))


def stamp_lineage(df: DataFrame, load_ts: _dt.datetime,
                  src_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Source system and one load timestamp shared by the whole run."""
    return df.withColumns({"src_system": F.lit(src_system),
                           "load_ts": F.lit(load_ts).cast("timestamp")})


def standardize_materials(raw: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Material records with conformed names, boolean hazmat and batch flags,
    type and procurement labels, unit validity, lineage and ``record_hash``
    over (id, description, status, cost, unit).  One projection, no shuffle."""
    df = conform_names(raw.select(*MATERIAL_NAMES), MATERIAL_NAMES)
    df = df.withColumns({"is_hazmat": flag_to_boolean("is_hazmat", "Y"),
                         "batch_flag": flag_to_boolean("batch_flag", "X")})
    df = df.withColumns({
        "mat_type_label": map_codes("mat_type", MATERIAL_TYPE_LABELS),
        "proc_type_label": map_codes("proc_type", PROCUREMENT_TYPE_LABELS),
        "uom_is_valid": in_values("uom", VALID_UOMS)})
    df = stamp_lineage(df, load_ts)
    return df.withColumn("record_hash",
                         record_hash("mat_id", "description", "status", "std_cost", "uom"))


def standardize_suppliers(raw: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Supplier records with conformed names, boolean flags and lineage.
    ``is_single_source`` replaces the raw flag in place; ``is_certified`` and
    ``is_active`` sit beside the raw text.  Text is not trimmed or re-cased."""
    df = conform_names(raw.select(*SUPPLIER_NAMES), SUPPLIER_NAMES)
    df = df.withColumns({
        "is_single_source": flag_to_boolean("is_single_source", "Y"),
        "is_certified": flag_to_boolean("certified", "Y"),
        "is_active": flag_to_boolean("active", "Y")})
    return stamp_lineage(df, load_ts)


# Reference SQL (DuckDB dialect) over views named after the raw tables.
def _fingerprint_sql(*cols: str) -> str:
    parts = [f"CASE WHEN {c} IS NULL THEN 'N' ELSE 'V' || length({c}) || ':' || {c} END"
             for c in cols]
    return "sha256(concat_ws('|', " + ", ".join(parts) + "))"


STANDARDIZE_MATERIALS_SQL = f"""
SELECT material_id AS mat_id, material_type AS mat_type, description, uom,
       lifecycle_status AS status, lead_time_days, lot_size, safety_stock, reorder_point,
       standard_cost_usd AS std_cost, procurement_type AS proc_type, mrp_controller AS planner,
       coalesce(hazmat_flag = 'Y', false) AS is_hazmat, country_of_origin AS origin_country,
       coalesce(batch_tracking = 'X', false) AS batch_flag, created_date, last_changed_date,
       CASE material_type WHEN 'ROH' THEN 'Raw Material' WHEN 'HALB' THEN 'Semi-Finished'
            WHEN 'FERT' THEN 'Finished Good' WHEN 'VERP' THEN 'Packaging'
            WHEN 'HIBE' THEN 'MRO' ELSE 'Unknown' END AS mat_type_label,
       CASE procurement_type WHEN 'E' THEN 'External' WHEN 'F' THEN 'In-House'
            WHEN 'X' THEN 'Both' ELSE 'Unknown' END AS proc_type_label,
       coalesce(uom IN ('EA','KG','L','M','PC','SET','BOX','G','ML','FT','LB','TON','ROL'), false)
         AS uom_is_valid,
       'ERP_MAIN' AS src_system, TIMESTAMPTZ '2025-01-01 02:00:00+00' AS load_ts,
       {_fingerprint_sql("material_id", "description", "lifecycle_status",
                         "CAST(standard_cost_usd AS VARCHAR)", "uom")} AS record_hash
FROM material_master
"""

STANDARDIZE_SUPPLIERS_SQL = """
SELECT supplier_id AS sup_id, supplier_name AS sup_name, supplier_site AS site, country, tax_id,
       payment_terms, currency, risk_category AS risk_cat, certified,
       coalesce(single_source_flag = 'Y', false) AS is_single_source, active, created_date,
       coalesce(certified = 'Y', false) AS is_certified, coalesce(active = 'Y', false) AS is_active,
       'ERP_MAIN' AS src_system, TIMESTAMPTZ '2025-01-01 02:00:00+00' AS load_ts
FROM supplier_master
"""
