"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Units of measure a material record may carry (case-sensitive, untrimmed).
VALID_UOMS = ("EA", "KG", "L", "M", "PC", "SET", "BOX", "G", "ML", "FT", "LB", "TON", "ROL")

# Material type codes and their labels.
MATERIAL_TYPE_LABELS = {
    "ROH": "Raw Material",
    "HALB": "Semi-Finished",
    "FERT": "Finished Good",
    "VERP": "Packaging",
    "HIBE": "MRO",
}

# Procurement type codes and their labels.
PROCUREMENT_TYPE_LABELS = {"E": "External", "F": "In-House", "X": "Both"}

# Lifecycle statuses that make a component a supply problem.
PROBLEM_STATUSES = ("OBSOLETE", "BLOCKED", "DISCONTINUED")

# Inclusive upper bounds (days) of the aging buckets and their labels.
AGING_BUCKETS = ((30, "0-30 days"), (90, "31-90 days"), (180, "91-180 days"),
                 (365, "181-365 days"))
AGING_OVERFLOW = "365+ days (excess/obsolete risk)"

OPEN_END = _dt.date(9999, 12, 31)


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: ColumnOrName) -> Column:
    """Null, empty, or only U+0020 spaces.  Tabs and other white space are
    content.  Never null itself."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def filled(c: ColumnOrName) -> Column:
    """Opposite of :func:`blank` for text; for other types, not null."""
    return ~blank(c)


def text(c: ColumnOrName) -> Column:
    """The value as text, with null printed as nothing."""
    return F.coalesce(col(c).cast("string"), F.lit(""))


def concat_text(*parts: Column | str) -> Column:
    """Null-safe concatenation.  A ``str`` part is literal text (not a column
    name); a ``Column`` part prints null as nothing."""
    cols = [F.lit(p) if isinstance(p, str) else text(p) for p in parts]
    return F.concat(*cols)


def is_exactly(c: ColumnOrName, value: str) -> Column:
    """Case-sensitive equality that is false, not null, for a null value."""
    return col(c).eqNullSafe(F.lit(value))


def flag_to_boolean(c: ColumnOrName, true_value: str = "Y") -> Column:
    return is_exactly(c, true_value)


def in_values(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Membership that is false, not null, for a null value."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def map_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = "Unknown") -> Column:
    """Translate codes through a literal map; unknown or null codes give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col(c)), F.lit(default))


def record_hash(*cols: ColumnOrName) -> Column:
    """SHA-256 fingerprint of several values.

    Each value is written as ``N`` when null or ``V<length>:<text>`` otherwise,
    so that null and empty differ and no separator inside a value can make two
    different tuples collide.  Stable across runs and machines.
    """
    parts = []
    for c in cols:
        t = col(c).cast("string")
        parts.append(F.when(t.isNull(), F.lit("N"))
                     .otherwise(F.concat(F.lit("V"), F.length(t).cast("string"), F.lit(":"), t)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def normalize_name(c: ColumnOrName, synonyms: Mapping[str, str] | None = None) -> Column:
    """Upper-case with full Unicode case mapping, collapse every run of Unicode
    white space to one space, replace whole words by their synonyms, strip."""
    if synonyms is None:
        synonyms = {"CORPORATION": "CORP", "SUPPLIES": "SUPPLY"}
    out = F.regexp_replace(F.upper(col(c)), r"(?U)\s+", " ")
    for word, repl in synonyms.items():
        out = F.regexp_replace(out, rf"(?U)\b{word}\b", repl)
    return F.trim(out)


def match_key(name: ColumnOrName, country: ColumnOrName) -> Column:
    """``name|country``; a null country gives nothing after the bar and a null
    name gives a null key."""
    return F.concat(col(name), F.lit("|"), F.coalesce(col(country), F.lit("")))


def pct_tenths(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``100 * n / d`` rounded half-up to one decimal, as ``decimal(4,1)``,
    computed in exact integer arithmetic; null when ``d`` is 0 or null.
    Inputs are non-negative counts with ``n <= d``."""
    n, d = col(numerator).cast("long"), col(denominator).cast("long")
    tenths = F.when(d > 0, F.call_function("div", n * 2000 + d, d * 2))
    return (tenths.cast("decimal(5,0)") / F.lit(10)).cast("decimal(4,1)")


def days_between(start: ColumnOrName, as_of: _dt.date) -> Column:
    """Whole days from ``start`` to ``as_of``; negative when ``start`` is later."""
    return F.datediff(F.lit(as_of), col(start))


def aging_bucket(days: ColumnOrName) -> Column:
    """Bucket label by inclusive upper bounds; negatives land in the first
    bucket and a null age in the overflow bucket."""
    d = col(days)
    expr = None
    for bound, label in AGING_BUCKETS:
        expr = (F.when(d <= bound, F.lit(label)) if expr is None
                else expr.when(d <= bound, F.lit(label)))
    return expr.otherwise(F.lit(AGING_OVERFLOW))


def completeness_fields(description: ColumnOrName, uom: ColumnOrName,
                        lead_time: ColumnOrName, planner: ColumnOrName,
                        lot_size: ColumnOrName, cost: ColumnOrName) -> Column:
    """How many of the six critical material fields are filled (0..6)."""
    flags = [filled(description), filled(uom), col(lead_time).isNotNull(),
             filled(planner), col(lot_size).isNotNull(), col(cost).isNotNull()]
    total = F.lit(0)
    for f in flags:
        total = total + f.cast("int")
    return total


def completeness_score(filled_count: ColumnOrName, fields: int = 6) -> Column:
    """``100 * filled / fields`` rounded half-up to one decimal, ``decimal(4,1)``."""
    return pct_tenths(filled_count, F.lit(fields))
