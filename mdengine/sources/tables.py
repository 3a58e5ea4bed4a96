"""Declared schemas of the eight raw extracts, and schema-checked scans.

Each extract is one Parquet dataset named after its table.  A scan checks the
file's schema against the declaration before any job runs: a missing column or
a type that cannot hold the declared values fails fast, on the driver, without
reading data.  Columns are then cast to the declared types (a no-op when they
already match), so downstream code can rely on exact types while Catalyst still
prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
QTY = T.DecimalType(13, 3)
QTY2 = T.DecimalType(13, 2)
MONEY = T.DecimalType(13, 2)
VALUE = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "material_master": _schema(
        ("material_id", S), ("material_type", S), ("description", S), ("uom", S),
        ("lifecycle_status", S), ("lead_time_days", I), ("lot_size", I),
        ("safety_stock", I), ("reorder_point", I), ("standard_cost_usd", MONEY),
        ("procurement_type", S), ("mrp_controller", S), ("hazmat_flag", S),
        ("country_of_origin", S), ("batch_tracking", S), ("created_date", D),
        ("last_changed_date", D),
    ),
    "plant_material_view": _schema(
        ("material_id", S), ("plant", S), ("storage_location", S),
        ("special_procurement", S), ("plant_specific_lead_time", I),
        ("plant_status", S),
    ),
    "bom_header": _schema(
        ("bom_number", S), ("parent_material", S), ("bom_usage", S),
        ("valid_from", D), ("valid_to", D), ("bom_status", S), ("plant", S),
        ("base_quantity", QTY), ("base_uom", S),
    ),
    "bom_item": _schema(
        ("bom_number", S), ("item_number", I), ("component_material", S),
        ("quantity", QTY), ("uom", S), ("scrap_factor", T.DecimalType(5, 3)),
        ("is_phantom", S), ("valid_from", D), ("valid_to", D),
    ),
    "supplier_master": _schema(
        ("supplier_id", S), ("supplier_name", S), ("supplier_site", S),
        ("country", S), ("tax_id", S), ("payment_terms", S), ("currency", S),
        ("risk_category", S), ("certified", S), ("single_source_flag", S),
        ("active", S), ("created_date", D),
    ),
    "purchase_order_header": _schema(
        ("po_number", L), ("supplier_id", S), ("po_date", D), ("plant", S),
        ("currency", S), ("status", S),
    ),
    "purchase_order_line": _schema(
        ("po_number", L), ("line_number", I), ("material_id", S),
        ("quantity_ordered", I), ("quantity_received", I),
        ("unit_price_usd", MONEY), ("promised_delivery_date", D),
        ("actual_delivery_date", D), ("uom", S),
    ),
    "inventory_balance": _schema(
        ("material_id", S), ("plant", S), ("storage_location", S),
        ("qty_on_hand", QTY2), ("qty_available", QTY2), ("qty_blocked", QTY2),
        ("qty_qc_hold", QTY2), ("unit_value_usd", MONEY),
        ("total_value_usd", VALUE), ("last_movement_date", D),
        ("snapshot_date", D),
    ),
}

# The extracts that land in the raw zone together.
RAW_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

TABLE_SCHEMAS |= {
    "goods_receipt": _schema(
        ("receipt_number", T.LongType()), ("po_number", T.LongType()), ("line_number", T.IntegerType()),
        ("movement_type", T.StringType()), ("quantity", T.IntegerType()), ("posting_date", D),
    ),
    "supplier_ownership": _schema(
        ("company_id", T.StringType()), ("parent_company_id", T.StringType()), ("company_name", T.StringType()),
    ),
    "source_material": _schema(
        ("source_system", T.StringType()), ("part_number", T.StringType()), ("erp_material_id", T.StringType()),
        ("title", T.StringType()), ("unit", T.StringType()), ("state", T.StringType()),
        ("unit_cost_usd", MONEY), ("modified_on", D),
    ),
}


class SchemaMismatch(ValueError):
    """An extract lacks a declared column or carries an incompatible type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _fits(actual: T.DataType, declared: T.DataType) -> bool:
    """True when every value of ``actual`` is representable in ``declared``."""
    if actual == declared:
        return True
    a, d = type(actual), type(declared)
    if a in _INTEGRAL_RANK and d in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[a] <= _INTEGRAL_RANK[d]
    if isinstance(actual, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (actual.scale <= declared.scale and
                actual.precision - actual.scale <= declared.precision - declared.scale)
    if a in _INTEGRAL_RANK and isinstance(declared, T.DecimalType):
        digits = {1: 3, 2: 5, 3: 10, 4: 19}[_INTEGRAL_RANK[a]]
        return declared.precision - declared.scale >= digits
    if isinstance(actual, (T.StringType, T.VarcharType, T.CharType)):
        return isinstance(declared, T.StringType)
    return False


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and cast to it.

    Extra columns are dropped; missing or incompatible ones raise
    :class:`SchemaMismatch`.  The check reads only metadata.
    """
    declared = schema or TABLE_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _fits(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([
        F.col(f.name) if actual[f.name] == f.dataType
        else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in declared.fields
    ])


def coerce_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns to declared types.  An empty cell is null, and a value that
    does not parse as its type becomes null rather than failing the job (the
    text is kept as is for string columns, so ``NA`` stays ``NA``).  Dates are
    ``yyyy-MM-dd`` in full."""
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        cell = F.when(c == "", F.lit(None)).otherwise(c)
        if isinstance(field.dataType, T.DateType):
            cell = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c)
        out.append((cell if isinstance(field.dataType, T.StringType)
                    else cell.try_cast(field.dataType)).alias(field.name))
    return df.select(out)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Scan a headered CSV extract as text and coerce it to the declared schema.

    Quotes are escaped by doubling, and the header must name every declared
    column.  ``multi_line`` allows quoted fields to span lines; each file is
    then read by one task, while other files are split.  No schema is inferred, so the
    scan is a single pass.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
           .option("mode", "FAILFAST").option("enforceSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .schema(T.StructType([T.StructField(f.name, T.StringType(), True)
                                 for f in TABLE_SCHEMAS[name].fields]))
           .csv(path))
    return coerce_types(raw, TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               multi_line: bool = False) -> DataFrame:
    """Scan one extract (``parquet`` or ``csv``) and conform it to its
    declared schema.  ``multi_line`` is for CSV whose fields span lines."""
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return read_csv_table(spark, path, name, multi_line)
    return conform(spark.read.parquet(path), name)


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Scan several extracts; the result maps table name to DataFrame."""
    return {n: read_table(spark, data_dir, n, fmt) for n in names}


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a session temporary view under its table
    name, so a team can query the extracts with ``spark.sql``; an existing
    view of the same name is replaced.  Returns the view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
