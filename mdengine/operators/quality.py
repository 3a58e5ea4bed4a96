"""A data-quality rule framework that produces one exception table.

A rule has an id, a name, a severity, a domain and one sentence of business
impact, plus the logic that finds its violations.  Three kinds exist:

* :class:`RowRule` judges each row of one table on its own values.  All row
  rules on the same table are fused into a single scan: every row yields an
  array of the rules it breaks, which ``inline`` turns into exception rows.
* :class:`QueryRule` needs joins; it is a function of the table mapping that
  returns ``entity_id`` and ``detail`` (and optionally ``plant``).
* :class:`SqlRule` is a user-supplied Spark SQL text over the tables, written
  with ``{table_name}`` placeholders; it returns ``entity_id`` and ``detail``.

The runner concatenates every rule's rows without removing duplicates and tags
them with the rule's metadata.  Counting and scorecards work on the result.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXCEPTION_COLUMNS = ["rule_id", "rule_name", "severity", "domain", "entity_id", "detail",
                     "business_impact"]
RULE_OUTPUT_COLUMNS = ["entity_id", "rule_id", "rule_name", "severity", "detail"]
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")
DOMAIN_ORDER = ("Material", "BOM", "Supplier", "Inventory")


@dataclass(frozen=True)
class Rule:
    rule_id: str
    rule_name: str
    severity: str
    domain: str
    business_impact: str

    def tables(self) -> tuple[str, ...]:
        raise NotImplementedError


@dataclass(frozen=True)
class RowRule(Rule):
    """Violation decided by one row of ``table``."""
    table: str = ""
    entity: str = ""
    condition: Callable[[_dt.date], Column] = field(default=None, repr=False)
    detail: Callable[[], Column] = field(default=None, repr=False)
    plant: str | None = None

    def tables(self) -> tuple[str, ...]:
        return (self.table,)


@dataclass(frozen=True)
class QueryRule(Rule):
    """Violations found by a DataFrame function of the tables and ``as_of``;
    it returns ``entity_id``, ``detail`` and optionally ``plant``."""
    reads: tuple[str, ...] = ()
    build: Callable[[Mapping[str, DataFrame], _dt.date], DataFrame] = field(
        default=None, repr=False)

    def tables(self) -> tuple[str, ...]:
        return self.reads


@dataclass(frozen=True)
class SqlRule(Rule):
    """Violations found by Spark SQL text over the tables.

    The text names tables as ``{table_name}`` placeholders and may use
    ``{as_of}`` for the run date; it must return ``entity_id`` and ``detail``.
    """
    reads: tuple[str, ...] = ()
    sql: str = ""

    def tables(self) -> tuple[str, ...]:
        return self.reads


RULE_FIELDS = ("rule_id", "rule_name", "severity", "domain", "business_impact", "reads", "sql")


def sql_rules_from_json(text: str) -> list[SqlRule]:
    """SQL rules kept as configuration: a JSON list of objects with
    ``rule_id``, ``rule_name``, ``severity``, ``domain``, ``business_impact``,
    ``reads`` (the tables the SQL names) and ``sql`` (Spark SQL returning
    ``entity_id`` and ``detail``, with tables written as ``{table_name}``).
    Unknown or missing fields and unknown severities are rejected."""
    items = json.loads(text)
    if not isinstance(items, list):
        raise ValueError("rule file must hold a JSON list")
    out = []
    for item in items:
        missing = [f for f in RULE_FIELDS if f not in item]
        extra = [f for f in item if f not in RULE_FIELDS]
        if missing or extra:
            raise ValueError(f"rule {item.get('rule_id')}: missing {missing}, unknown {extra}")
        if item["severity"] not in SEVERITIES:
            raise ValueError(f"rule {item['rule_id']}: severity must be one of {SEVERITIES}")
        out.append(SqlRule(item["rule_id"], item["rule_name"], item["severity"], item["domain"],
                           item["business_impact"], reads=tuple(item["reads"]), sql=item["sql"]))
    return out


def _meta_columns(rule: Rule) -> list[Column]:
    return [F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.rule_name).alias("rule_name"),
            F.lit(rule.severity).alias("severity"), F.lit(rule.domain).alias("domain"),
            F.lit(rule.business_impact).alias("business_impact")]


def _row_rules_scan(df: DataFrame, rules: Sequence[RowRule], as_of: _dt.date) -> DataFrame:
    """One pass over ``df`` that emits a row per (row, broken rule)."""
    hits = []
    for r in rules:
        plant = F.col(r.plant) if r.plant else F.lit(None).cast("string")
        payload = F.struct(*_meta_columns(r),
                           F.col(r.entity).cast("string").alias("entity_id"),
                           r.detail().cast("string").alias("detail"),
                           plant.alias("plant"))
        hits.append(F.when(F.coalesce(r.condition(as_of), F.lit(False)), payload))
    arr = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return df.select(F.inline(arr)).select(*EXCEPTION_COLUMNS, "plant")


def _query_rule_rows(rule: Rule, tables: Mapping[str, DataFrame], as_of: _dt.date) -> DataFrame:
    if isinstance(rule, QueryRule):
        found = rule.build(tables, as_of)
    elif isinstance(rule, SqlRule):
        spark = next(iter(tables.values())).sparkSession
        found = spark.sql(rule.sql, as_of=F.lit(as_of), **{t: tables[t] for t in rule.reads})
    else:
        raise TypeError(f"unsupported rule type {type(rule).__name__}")
    plant = F.col("plant") if "plant" in found.columns else F.lit(None).cast("string")
    return found.select(*_meta_columns(rule),
                        F.col("entity_id").cast("string").alias("entity_id"),
                        F.col("detail").cast("string").alias("detail"),
                        plant.alias("plant")).select(*EXCEPTION_COLUMNS, "plant")


def run_rules(tables: Mapping[str, DataFrame], as_of: _dt.date, rules: Iterable[Rule],
              with_plant: bool = False) -> DataFrame:
    """Run ``rules`` and return the exception table (seven columns, plus
    ``plant`` when ``with_plant``).  Row rules on one table share one scan."""
    rules = list(rules)
    if not rules:
        raise ValueError("no rules to run")
    parts: list[DataFrame] = []
    by_table: dict[str, list[RowRule]] = {}
    for r in rules:
        if isinstance(r, RowRule):
            by_table.setdefault(r.table, []).append(r)
        else:
            parts.append(_query_rule_rows(r, tables, as_of))
    for table, group in by_table.items():
        parts.insert(0, _row_rules_scan(tables[table], group, as_of))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if with_plant else out.select(*EXCEPTION_COLUMNS)


def rule_violations(rule: Rule, tables: Mapping[str, DataFrame], as_of: _dt.date) -> DataFrame:
    """One rule's rows in the rule's own five-column form."""
    return run_rules(tables, as_of, [rule]).select(*RULE_OUTPUT_COLUMNS)


def rule_catalog(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """The rules' metadata as a small table (one row per rule)."""
    schema = T.StructType([T.StructField(c, T.StringType(), False) for c in
                           ("rule_id", "rule_name", "severity", "domain", "business_impact")])
    return spark.createDataFrame(
        [(r.rule_id, r.rule_name, r.severity, r.domain, r.business_impact) for r in rules],
        schema)


def rule_counts(exceptions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Violations per rule, including rules that found nothing.

    The exception table is reduced to one row per rule (map-side first)
    before it meets the catalog, so the join is between two tiny tables.
    """
    counts = exceptions.groupBy("rule_id").agg(F.count(F.lit(1)).alias("violations"))
    catalog = rule_catalog(exceptions.sparkSession, rules)
    return (catalog.join(counts, "rule_id", "left")
            .select("rule_id", "rule_name", "severity", "domain",
                    F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))


def _severity_counts(df: DataFrame, weight: str | None = None) -> list[Column]:
    out = []
    for sev in SEVERITIES:
        hit = F.col("severity") == sev
        if weight is None:
            out.append(F.count_if(hit).alias(sev.lower()))
        else:
            out.append(F.coalesce(F.sum(F.when(hit, F.col(weight))), F.lit(0))
                       .cast("long").alias(sev.lower()))
    return out


def scorecard(counts: DataFrame, domains: Sequence[str] = DOMAIN_ORDER) -> DataFrame:
    """Domain by severity counts with a total column and a ``TOTAL`` row.

    Built from :func:`rule_counts` (one row per rule), so it runs on a table
    the size of the rule catalog.  Every domain in ``domains`` gets a row,
    with zeros when it has no exceptions; other domains follow them.
    """
    spark = counts.sparkSession
    dom = spark.createDataFrame([(d, i) for i, d in enumerate(domains)],
                                "domain string, _order int")
    per = counts.groupBy("domain").agg(*_severity_counts(counts, "violations"))
    sev = [s.lower() for s in SEVERITIES]
    rows = (dom.join(per, "domain", "full").select(
        "domain", F.coalesce("_order", F.lit(len(domains))).alias("_order"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sev]))
    total = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sev]) \
        .select(F.lit("TOTAL").alias("domain"), F.lit(len(domains) + 1).alias("_order"), *sev)
    return (rows.unionByName(total)
            .withColumn("total", sum((F.col(c) for c in sev[1:]), F.col(sev[0])))
            .orderBy("_order", "domain").drop("_order"))


def scorecard_by_plant(exceptions_with_plant: DataFrame,
                       plant_view: DataFrame | None = None,
                       unassigned: str = "UNASSIGNED") -> DataFrame:
    """Exception counts by plant, domain and severity.

    Rules that know their plant (stock rows, BOM headers) keep it.  A
    material-domain exception without one is attributed to every plant the
    material is extended to; what is left is counted under ``unassigned``.
    """
    exc = exceptions_with_plant
    if plant_view is not None:
        pairs = (plant_view.select(F.col("material_id").alias("_mid"),
                               F.col("plant").alias("_plant"))
                 .filter(F.col("_plant").isNotNull()).distinct())
        needs = exc.filter(F.col("plant").isNull() & (F.col("domain") == "Material"))
        rest = exc.filter(~(F.col("plant").isNull() & (F.col("domain") == "Material")))
        spread = (needs.join(pairs, needs["entity_id"] == pairs["_mid"], "left")
                  .withColumn("plant", F.col("_plant")).drop("_mid", "_plant"))
        exc = rest.unionByName(spread)
    exc = exc.withColumn("plant", F.coalesce("plant", F.lit(unassigned)))
    return (exc.groupBy("plant", "domain").agg(*_severity_counts(exc))
            .withColumn("total", F.col("critical") + F.col("high") + F.col("medium")))


def compare_runs(current: DataFrame, previous: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule: violations then and now, and how many are new or resolved.

    Exceptions are matched on (rule, entity, detail) as multisets: if a key
    occurs three times now and once before, two are new.  Keys are counted on
    each side first, so only one row per distinct key is shuffled.
    """
    key = ["rule_id", "entity_id", "detail"]
    cur = current.groupBy(*key).agg(F.count(F.lit(1)).alias("_cur"))
    prev = previous.groupBy(*key).agg(F.count(F.lit(1)).alias("_prev"))
    both = cur.join(prev, [cur[k].eqNullSafe(prev[k]) for k in key], "full").select(
        F.coalesce(cur["rule_id"], prev["rule_id"]).alias("rule_id"),
        F.coalesce("_cur", F.lit(0)).alias("_cur"), F.coalesce("_prev", F.lit(0)).alias("_prev"))
    per_rule = both.groupBy("rule_id").agg(
        F.sum("_prev").alias("previous_violations"),
        F.sum("_cur").alias("current_violations"),
        F.sum(F.greatest(F.col("_cur") - F.col("_prev"), F.lit(0))).alias("new_violations"),
        F.sum(F.greatest(F.col("_prev") - F.col("_cur"), F.lit(0))).alias("resolved_violations"))
    catalog = rule_catalog(current.sparkSession, rules).drop("business_impact")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
              ("previous_violations", "current_violations", "new_violations",
               "resolved_violations")]
    return (catalog.join(per_rule, "rule_id", "left")
            .select("rule_id", "rule_name", "severity", "domain", *counts)
            .withColumn("change", F.col("current_violations") - F.col("previous_violations")))


def with_scorecard(compared: DataFrame) -> DataFrame:
    """Rows of :func:`compare_runs`, followed by their sums by domain and severity."""
    sums = [c for c in compared.columns if c not in ("rule_id", "rule_name", "severity", "domain")]
    cells = compared.groupBy("domain", "severity").agg(*[F.sum(c).cast("long").alias(c) for c in sums])
    return (compared.withColumn("level", F.lit("rule"))
            .unionByName(cells.withColumn("level", F.lit("scorecard")), allowMissingColumns=True))
