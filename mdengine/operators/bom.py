"""Bill-of-materials analysis: effective edges, multi-level explosion, costing,
rollups and where-used impact.

Scale notes
-----------
* The explosion is a bounded loop of equi-joins, one per level.  Before each
  join the frontier keeps only paths whose last component is itself an
  assembly (``has_children``), so paths that end in raw materials -- including
  a hot component used by a large share of all items -- never enter the
  shuffle.  Adaptive execution still splits any skewed partition that remains.
* Listed paths are never merged: each path carries its own quantity and cost.
  Reports that only add up costs use :func:`merged_paths`, where equal paths
  are one row with a count, so shared sub-assemblies do not multiply rows.
* Quantities are exact decimals.  ``decimal(24,6) * decimal(13,3)`` fits the
  38-digit limit, so each step is exact before it is rounded half-up to
  6 places.
* Aggregates (rollup, impact) shuffle on the root or component key and combine
  map-side first.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PROBLEM_STATUSES, is_exactly
from ..session import materialize, materialize_counted

QTY_TYPE = "decimal(24,6)"
EDGE_COLUMNS = ["bom_number", "parent_material", "component_material", "item_number",
                "quantity", "is_phantom", "item_valid_from", "item_valid_to"]
PATH_COLUMNS = ["root_material", "bom_level", "bom_number", "parent_material",
                "component_material", "extended_qty", "is_phantom"]
COSTED_COLUMNS = ["root_material", "bom_level", "parent_material", "component_material",
                  "component_description", "material_type", "lifecycle_status",
                  "extended_qty", "uom", "extended_cost_usd", "is_phantom"]


def effective_headers(header: DataFrame, as_of: _dt.date, plant: str | None = None,
                      bom_usage: str | None = None) -> DataFrame:
    """Headers that are ``ACTIVE`` and valid on ``as_of`` (both bounds included;
    null bounds and inverted ranges never match), optionally of one plant and
    usage.  The predicates are pushed into the Parquet scan."""
    cond = ((F.col("bom_status") == "ACTIVE")
            & (F.col("valid_from") <= F.lit(as_of))
            & (F.col("valid_to") >= F.lit(as_of)))
    if plant is not None:
        cond = cond & (F.col("plant") == plant)
    if bom_usage is not None:
        cond = cond & (F.col("bom_usage") == bom_usage)
    return header.filter(cond)


def effective_edges(header: DataFrame, item: DataFrame, as_of: _dt.date,
                    plant: str | None = None, bom_usage: str | None = None) -> DataFrame:
    """Parent-to-component edges of effective BOMs.

    One row per (header row, item row) pair with equal ``bom_number``: repeated
    rows on either side multiply, as they would in the source system's join.
    Item dates, usage, plant, base quantity and scrap are carried or ignored,
    never applied.
    """
    heads = effective_headers(header, as_of, plant, bom_usage).select("bom_number", "parent_material")
    items = item.select("bom_number", "component_material", "item_number", "quantity",
                        "is_phantom", F.col("valid_from").alias("item_valid_from"),
                        F.col("valid_to").alias("item_valid_to"))
    return heads.join(items, "bom_number").select(*EDGE_COLUMNS)


def with_assembly_flag(edges: DataFrame) -> DataFrame:
    """Add ``has_children``: whether the edge's component is the parent of any
    edge, i.e. whether a path ending here can be extended."""
    parents = (edges.select(F.col("parent_material").alias("component_material"))
               .distinct().withColumn("has_children", F.lit(True)))
    return (edges.join(parents, "component_material", "left")
            .withColumn("has_children", F.coalesce("has_children", F.lit(False))))


def _level_one(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.col("parent_material").alias("root_material"),
        F.lit(1).alias("bom_level"),
        "bom_number", "parent_material", "component_material",
        F.col("_edge_qty").cast(QTY_TYPE).alias("extended_qty"),
        "is_phantom", "has_children")


def _extend(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """One more level: each extendable path joined with every edge leaving its
    last component."""
    f = (frontier.filter("has_children")
         .select("root_material", "bom_level", F.col("component_material").alias("_via"),
                 F.col("extended_qty").alias("_prev_qty")))
    return (f.join(edges, f["_via"] == edges["parent_material"])
            .select("root_material", (F.col("bom_level") + 1).alias("bom_level"),
                    "bom_number", "parent_material", "component_material",
                    F.round(F.col("_prev_qty") * F.col("_edge_qty"), 6)
                    .cast(QTY_TYPE).alias("extended_qty"),
                    "is_phantom", "has_children"))


def explode(edges: DataFrame, max_depth: int = 5, qty: Column | None = None,
            keep_flag: bool = False, roots: DataFrame | None = None) -> DataFrame:
    """Multi-level explosion of at most ``max_depth`` levels.

    Every edge is a level-1 path rooted at its parent -- every BOM parent is a
    root, not only finished goods.  A path of level L ending in component c
    extends by every edge whose parent is c; ``extended_qty`` is the previous
    quantity times the edge quantity, rounded half-up to 6 places.  Paths are
    never merged, so diamonds and repeated edges give repeated rows, and a
    cycle repeats until ``max_depth``.  A null quantity stays null downstream.

    ``qty`` overrides the per-edge quantity (for example scrap-adjusted);
    ``keep_flag`` keeps ``has_children`` for leaf analysis; ``roots`` (one column
    ``root_material``) explodes only those parents.

    The flagged edges and every intermediate level are stored in the checkpoint
    folder: level L is one join of the stored level L-1 with the stored edges,
    a lost executor never recomputes earlier levels, and each write counts the
    paths that can still extend, so the loop stops as soon as none is left.
    """
    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    edge_qty = F.col("quantity") if qty is None else qty
    flagged, seen = materialize_counted(
        with_assembly_flag(edges).select(
            "bom_number", "parent_material", "component_material",
            edge_qty.alias("_edge_qty"), "is_phantom", "has_children"),
        "bom-edges", _extendable())
    # Level 1 is a projection of the stored edges and needs no storing.
    first = _level_one(flagged)
    if roots is not None:
        first = first.join(roots, "root_material", "left_semi")
    paths = _all_levels(first, lambda level: _extend(level, flagged), seen, max_depth, "bom-level")
    cols = PATH_COLUMNS + (["has_children"] if keep_flag else [])
    return paths.select(*cols)


def _extendable() -> dict[str, Column]:
    return {"extendable": F.count_if(F.col("has_children"))}


def _all_levels(level: DataFrame, extend: Callable[[DataFrame], DataFrame], seen: dict, max_depth: int,
                tag: str) -> DataFrame:
    """``level`` and all that follow from it, until none can be extended.  The
    last one is read once, so it is not stored."""
    levels = [level]
    for depth in range(2, max_depth + 1):
        if not seen["extendable"]:
            break
        level = extend(level)
        if depth < max_depth:
            level, seen = materialize_counted(level, f"{tag}{depth}", _extendable())
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def merged_paths(edges: DataFrame, max_depth: int = 5, qty: Column | None = None) -> DataFrame:
    """The paths of :func:`explode`, equal ones counted instead of listed.

    Paths are equal that have the same root, level, component, quantity and flags;
    ``paths`` says how many there are.  Where sub-assemblies are shared, the number
    of paths grows with every level, but that of distinct quantities hardly does."""
    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    ends = ["component_material", "is_phantom", "has_children"]
    flagged, seen = materialize_counted(
        with_assembly_flag(edges.withColumn("_edge_qty", F.col("quantity") if qty is None else qty))
        .groupBy("parent_material", "_edge_qty", *ends).agg(F.count(F.lit(1)).alias("_ways")), "merged-edges", _extendable())
    first = flagged.select(F.col("parent_material").alias("root_material"), F.lit(1).alias("bom_level"),
                           F.col("_edge_qty").cast(QTY_TYPE).alias("extended_qty"), *ends, F.col("_ways").alias("paths"))

    def extend(level: DataFrame) -> DataFrame:
        above = level.filter("has_children").select(
            "root_material", F.col("bom_level") + 1, F.col("component_material").alias("_via"), "extended_qty", "paths"
        ).toDF("root_material", "bom_level", "_via", "_prev_qty", "_prev_paths")
        quantity = F.round(F.col("_prev_qty") * F.col("_edge_qty"), 6).cast(QTY_TYPE)
        return (above.join(flagged, above["_via"] == flagged["parent_material"])
                .groupBy("root_material", "bom_level", quantity.alias("extended_qty"), *ends)
                .agg(F.sum(F.col("_prev_paths") * F.col("_ways")).alias("paths")))
    return _all_levels(first, extend, seen, max_depth, "merged-level")


def cost_paths(paths: DataFrame, materials: DataFrame) -> DataFrame:
    """Attach the component's master attributes and extended cost.

    Each path pairs with every master row of its component (repeated master
    rows repeat the path); a path without a master row stays once with null
    attributes and cost 0.  ``extended_cost_usd`` is the 6-place quantity times
    the standard cost (null cost as 0) rounded half-up to cents; the shown
    quantity is rounded to 4 places.
    """
    extra = [c for c in paths.columns if c not in PATH_COLUMNS]
    m = materials.select(F.col("material_id").alias("_mid"),
                         F.col("description").alias("component_description"),
                         "material_type", "lifecycle_status", "uom", "standard_cost_usd")
    joined = paths.join(m, paths["component_material"] == m["_mid"], "left")
    return joined.select(
        "root_material", "bom_level", "parent_material", "component_material",
        "component_description", "material_type", "lifecycle_status",
        F.round("extended_qty", 4).cast("decimal(24,4)").alias("extended_qty"),
        "uom", _extended_cost().alias("extended_cost_usd"), "is_phantom",
        *extra)


def _extended_cost() -> Column:
    cost = F.coalesce(F.col("standard_cost_usd"), F.lit(0).cast("decimal(13,2)"))
    return F.round(F.col("extended_qty") * cost, 2).cast("decimal(24,2)")


def cost_merged_paths(paths: DataFrame, materials: DataFrame) -> DataFrame:
    """What the rollups need of :func:`cost_paths`, for :func:`merged_paths`: the
    cost is that of one path, and ``paths`` tells how often it counts."""
    m = materials.select(F.col("material_id").alias("_mid"), "lifecycle_status", "standard_cost_usd")
    return paths.join(m, paths["component_material"] == m["_mid"], "left").select(
        *paths.columns, "lifecycle_status", _extended_cost().alias("extended_cost_usd"))


def _times(costed: DataFrame) -> Column:
    """How many paths a row stands for."""
    return F.col("paths") if "paths" in costed.columns else F.lit(1).cast("long")


def _total_cost(cost: Column, times: Column) -> Column:
    return F.coalesce(F.sum(cost * times), F.lit(0)).cast("decimal(38,2)")


def _path_count(condition: Column, times: Column) -> Column:
    return F.sum(F.when(condition, times).otherwise(0))


def cost_rollup(costed: DataFrame) -> DataFrame:
    """Per root: distinct components, deepest level, summed row costs and
    counts of OBSOLETE, BLOCKED and phantom rows.  A row of merged paths
    counts as many times as it stands for.

    The sum deliberately counts a sub-assembly's own cost and its children's
    (it sums every path row), and it sums already-rounded row costs.  The
    three counts are of rows, not distinct materials.
    """
    times = _times(costed)
    return costed.groupBy("root_material").agg(
        F.count_distinct("component_material").alias("total_components"),
        F.max("bom_level").cast("int").alias("max_depth"),
        _total_cost(F.col("extended_cost_usd"), times).alias("total_bom_cost_usd"),
        _path_count(is_exactly("lifecycle_status", "OBSOLETE"), times).alias("obsolete_components"),
        _path_count(is_exactly("lifecycle_status", "BLOCKED"), times).alias("blocked_components"),
        _path_count(is_exactly("is_phantom", "Y"), times).alias("phantom_components"),
    )


def _problem_roots(costed: DataFrame, statuses) -> DataFrame:
    keys = ["component_material", "component_description", "lifecycle_status"]
    # Distinct (component, root) pairs first: the shuffle is spread over the
    # pair, and each group then holds one row per root, not per path.
    return (costed.filter(F.col("lifecycle_status").isin(list(statuses)))
            .select(*keys, "root_material").distinct())


def containing_roots(starts: DataFrame, edges: DataFrame, max_depth: int = 5) -> DataFrame:
    """The roots that contain a material within ``max_depth`` levels.

    ``starts`` has ``origin`` and ``material``; returns distinct ``origin,
    root_material``.  Walks upwards, keeping distinct pairs per level, so the
    many paths between the two are never listed.  A pair is followed once, where
    it is first met, and the walk ends as soon as a level brings no new pair."""
    steps = materialize(edges.select(F.col("component_material").alias("below"),
                                     F.col("parent_material").alias("above")).distinct(), "used-edges")
    level, pairs = starts.select("origin", F.col("material").alias("root_material")).distinct(), None
    for depth in range(1, max_depth + 1):
        level = (level.join(steps, F.col("root_material") == F.col("below"))
                 .select("origin", F.col("above").alias("root_material")).distinct())
        if pairs is not None:
            level = level.join(pairs, ["origin", "root_material"], "left_anti")
        level, seen = materialize_counted(level, f"used{depth}")
        pairs = level if pairs is None else pairs.union(level)
        if not seen["rows"]:
            break
    return pairs


def where_used(edges: DataFrame, materials: DataFrame, max_depth: int = 5,
               statuses=PROBLEM_STATUSES) -> DataFrame:
    """Each problem component with every root that contains it within ``max_depth`` levels.

    Returns the columns that :func:`impact` and :func:`impact_counts` read."""
    problems = (materials.filter(F.col("lifecycle_status").isin(list(statuses)))
                .select(F.col("material_id").alias("component_material"),
                        F.col("description").alias("component_description"), "lifecycle_status")
                .distinct())
    starts = problems.select(F.col("component_material").alias("origin"), F.col("component_material").alias("material"))
    roots = containing_roots(starts, edges, max_depth)
    return problems.join(roots.withColumnRenamed("origin", "component_material"), "component_material")


def impact(costed: DataFrame, statuses=PROBLEM_STATUSES) -> DataFrame:
    """Where-used impact of problem components: per component, description and
    status, the number of distinct roots containing it and their sorted list.

    The list holds one entry per distinct root; callers who only need the
    number should use :func:`impact_counts`, which never builds a list.
    """
    keys = ["component_material", "component_description", "lifecycle_status"]
    return (_problem_roots(costed, statuses).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("affected_finished_goods"),
        F.array_join(F.array_sort(F.collect_list("root_material")), ",")
        .alias("finished_goods_list")))


def impact_counts(costed: DataFrame, statuses=PROBLEM_STATUSES) -> DataFrame:
    """Count-only where-used impact: no root lists are collected."""
    keys = ["component_material", "component_description", "lifecycle_status"]
    return (_problem_roots(costed, statuses).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("affected_finished_goods")))


def top_cost(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` costliest roots, ties by root ascending, null totals last."""
    top = rollup.orderBy(F.desc_nulls_last("total_bom_cost_usd"), F.asc("root_material")).limit(k)
    return _ranked(top, [F.desc_nulls_last("total_bom_cost_usd"), F.asc("root_material")],
                   "cost_rank")


def top_impact(impact_df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` problem components reaching the most roots."""
    order = [F.desc("affected_finished_goods"), F.asc("component_material"),
             F.asc("lifecycle_status"), F.asc_nulls_first("component_description")]
    return _ranked(impact_df.orderBy(*order).limit(k), order, "impact_rank")


def _ranked(top: DataFrame, order, name: str) -> DataFrame:
    # ``top`` has at most k rows (a distributed top-k already ran), so a
    # single-partition window over it is bounded.
    from pyspark.sql import Window
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(name), *top.columns)


def top_impact_of_roots(roots: DataFrame, k: int = 5) -> DataFrame:
    """:func:`top_impact` from the pairs of :func:`where_used`; only the winners' roots are listed."""
    order = [F.desc("affected_finished_goods"), F.asc("component_material"),
             F.asc("lifecycle_status"), F.asc_nulls_first("component_description")]
    roots = materialize(roots, "used-roots")
    winners = materialize(impact_counts(roots).orderBy(*order).limit(k), "used-winners")
    same = [roots[c].eqNullSafe(winners[c]) for c in
            ("component_material", "component_description", "lifecycle_status")]
    return top_impact(impact(roots.join(winners, same, "left_semi")), k)


def cycle_report(paths: DataFrame) -> DataFrame:
    """Materials that reach themselves: the shortest such level and the number
    of such path rows."""
    return (paths.filter(F.col("root_material") == F.col("component_material"))
            .groupBy(F.col("root_material").alias("material_id"))
            .agg(F.min("bom_level").cast("int").alias("shortest_cycle_level"),
                 F.count(F.lit(1)).alias("cycle_paths")))


def truncation_report(flagged_paths: DataFrame, max_depth: int) -> DataFrame:
    """Roots whose explosion was cut at the depth limit: paths at level
    ``max_depth`` whose component still has an effective BOM of its own.
    ``cut_paths`` counts them and ``cut_components`` counts the distinct
    components where they stop.  Needs paths exploded with ``keep_flag=True``."""
    cut = flagged_paths.filter((F.col("bom_level") == max_depth) & F.col("has_children"))
    return cut.groupBy("root_material").agg(
        F.count(F.lit(1)).alias("cut_paths"),
        F.count_distinct("component_material").alias("cut_components"))


def leaf_cost_rollup(costed_flagged: DataFrame) -> DataFrame:
    """Per root, cost over leaf rows only (components with no effective BOM of
    their own), avoiding the double count of sub-assemblies.  Rows at the depth
    limit whose component still has a BOM are not leaves.  Needs paths exploded
    with ``keep_flag=True``, or merged ones."""
    leaf, times = ~F.col("has_children"), _times(costed_flagged)
    return costed_flagged.groupBy("root_material").agg(
        _path_count(leaf, times).alias("leaf_rows"),
        _total_cost(F.when(leaf, F.col("extended_cost_usd")), times).alias("leaf_cost_usd"))


def scrap_adjusted_quantity() -> Column:
    """Edge quantity raised by its scrap factor (null scrap as 0); exact."""
    return (F.col("quantity") * (F.lit(1).cast("decimal(1,0)")
                                 + F.coalesce(F.col("scrap_factor"),
                                              F.lit(0).cast("decimal(5,3)"))))


def scrap_edges(header: DataFrame, item: DataFrame, as_of: _dt.date) -> DataFrame:
    """Effective edges whose quantity already includes the scrap allowance."""
    heads = effective_headers(header, as_of).select("bom_number", "parent_material")
    items = item.select("bom_number", "component_material", "item_number",
                        scrap_adjusted_quantity().cast("decimal(20,6)").alias("quantity"),
                        "is_phantom", F.col("valid_from").alias("item_valid_from"),
                        F.col("valid_to").alias("item_valid_to"))
    return heads.join(items, "bom_number").select(*EDGE_COLUMNS)


def scrap_adjusted_cost(costed: DataFrame) -> DataFrame:
    """Per root, summed cost of a scrap-adjusted explosion."""
    return costed.groupBy("root_material").agg(
        _total_cost(F.col("extended_cost_usd"), _times(costed)).alias("scrap_adjusted_cost_usd"))


def where_used_approx(paths: DataFrame, lg_size: int = 12) -> DataFrame:
    """Approximate distinct roots per component with HyperLogLog sketches of at
    most ``2**lg_size`` cells.  They merge map-side, stay small for components
    with few roots, and never outgrow a fixed size."""
    return (paths.filter(F.col("component_material").isNotNull() & F.col("root_material").isNotNull())
            .groupBy("component_material")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("root_material", lg_size)).cast("double")
                 .alias("approx_roots")))


def explode_through_phantoms(edges: DataFrame, max_depth: int = 5) -> DataFrame:
    """The paths of :func:`explode`, with phantom assemblies left out.

    A phantom (``is_phantom`` exactly ``Y``) with components of its own gives no
    row; its components count as the next higher part's, with its quantity
    included.  At the last level, where nothing follows, and without components,
    it stays as a row."""
    flagged, seen = materialize_counted(
        with_assembly_flag(edges).select(
            F.col("parent_material").alias("_from"), "component_material", "quantity", "is_phantom", "has_children",
            (F.col("has_children") & is_exactly("is_phantom", "Y")).alias("passed")),
        "phantom-edges", {"extendable": F.count_if(F.col("has_children"))})
    level = flagged.select(
        F.col("_from").alias("root_material"), (~F.col("passed")).cast("int").alias("bom_level"),
        F.col("_from").alias("parent_material"), "component_material",
        F.col("quantity").cast(QTY_TYPE).alias("extended_qty"), "is_phantom", "has_children", "passed")
    paths = level.filter(~F.col("passed") if max_depth > 1 else F.lit(True))
    for depth in range(2, max_depth + 1):
        if not seen["extendable"]:
            break
        last = depth == max_depth
        above = level.filter("has_children").select(
            "root_material", F.col("bom_level").alias("_level"), F.col("component_material").alias("_via"),
            F.when(F.col("passed"), F.col("parent_material")).otherwise(F.col("component_material"))
            .alias("parent_material"), F.col("extended_qty").alias("_qty"))
        passed = F.lit(False) if last else F.col("passed")
        level = above.join(flagged, F.col("_via") == F.col("_from")).select(
            "root_material", (F.col("_level") + (~passed).cast("int")).alias("bom_level"), "parent_material",
            "component_material", F.round(F.col("_qty") * F.col("quantity"), 6).cast(QTY_TYPE).alias("extended_qty"),
            "is_phantom", "has_children", passed.alias("passed"))
        if not last:
            level, seen = materialize_counted(level, f"phantom-level{depth}",
                                              {"extendable": F.count_if(F.col("has_children"))})
        paths = paths.unionByName(level.filter(~F.col("passed")))
    return paths.select("root_material", "bom_level", "parent_material", "component_material", "extended_qty",
                        "is_phantom")


def explode_unbounded(edges: DataFrame) -> DataFrame:
    """Full-depth explosion that never revisits a material on the same path.

    ``path`` lists the root and every component so far.  Each level is
    materialized in the checkpoint folder, which keeps the plan one join deep
    and makes the loop's emptiness test cheap.  The loop ends when no path can
    extend; since a path holds distinct materials, it always ends.
    """
    flagged = materialize(with_assembly_flag(edges).select(
        "parent_material", "component_material", "has_children"), "bom-edges")
    extendable = {"extendable": F.count_if(F.col("has_children"))}
    level, seen = materialize_counted(flagged.select(
        F.col("parent_material").alias("root_material"), F.lit(1).alias("bom_level"),
        "parent_material", "component_material",
        F.array("parent_material", "component_material").alias("path"),
        "has_children"), "bom-path1", extendable)
    levels = [level]
    depth = 1
    while seen["extendable"]:
        depth += 1
        f = level.filter("has_children").select(
            "root_material", "bom_level", F.col("component_material").alias("_via"), "path")
        nxt = (f.join(flagged, f["_via"] == flagged["parent_material"])
               .filter(~F.array_contains("path", F.col("component_material")))
               .select("root_material", (F.col("bom_level") + 1).alias("bom_level"),
                       "parent_material", "component_material",
                       F.concat("path", F.array("component_material")).alias("path"),
                       "has_children"))
        level, seen = materialize_counted(nxt, f"bom-path{depth}", extendable)
        if not seen["rows"]:
            break
        levels.append(level)
    out = levels[0]
    for nxt in levels[1:]:
        out = out.unionByName(nxt)
    return out.select("root_material", F.col("bom_level").cast("int").alias("bom_level"),
                      "parent_material", "component_material", "path")


# Reference SQL (DuckDB dialect) stating what each report returns, over views
# named after the raw tables.  Tests compare the DataFrame operators with it.
EFFECTIVE_EDGES_SQL = """
SELECT i.bom_number, h.parent_material, i.component_material, i.item_number, i.quantity,
       i.is_phantom, i.valid_from AS item_valid_from, i.valid_to AS item_valid_to
FROM bom_header h JOIN bom_item i ON h.bom_number = i.bom_number
WHERE h.bom_status = 'ACTIVE' AND h.valid_from <= DATE '2024-12-31'
  AND h.valid_to >= DATE '2024-12-31'
"""

EXPLODE_SQL = """
WITH RECURSIVE edges AS (
  SELECT i.bom_number, h.parent_material, i.component_material, i.quantity, i.is_phantom
  FROM bom_header h JOIN bom_item i ON h.bom_number = i.bom_number
  WHERE h.bom_status = 'ACTIVE' AND h.valid_from <= DATE '2024-12-31'
    AND h.valid_to >= DATE '2024-12-31'
), paths AS (
  SELECT parent_material AS root_material, 1 AS bom_level, bom_number, parent_material,
         component_material, CAST(quantity AS DECIMAL(24,6)) AS extended_qty, is_phantom
  FROM edges
  UNION ALL
  SELECT p.root_material, p.bom_level + 1, e.bom_number, e.parent_material,
         e.component_material,
         CAST(ROUND(p.extended_qty * e.quantity, 6) AS DECIMAL(24,6)), e.is_phantom
  FROM paths p JOIN edges e ON e.parent_material = p.component_material
  WHERE p.bom_level < 5
)
SELECT * FROM paths
"""

COSTED_EXPLOSION_SQL = f"""
WITH x AS ({EXPLODE_SQL})
SELECT x.root_material, x.bom_level, x.parent_material, x.component_material,
       m.description AS component_description, m.material_type, m.lifecycle_status,
       CAST(ROUND(x.extended_qty, 4) AS DECIMAL(24,4)) AS extended_qty, m.uom,
       CAST(ROUND(x.extended_qty * COALESCE(m.standard_cost_usd, 0), 2) AS DECIMAL(24,2))
         AS extended_cost_usd,
       x.is_phantom
FROM x LEFT JOIN material_master m ON m.material_id = x.component_material
"""

COST_ROLLUP_SQL = f"""
WITH c AS ({COSTED_EXPLOSION_SQL})
SELECT root_material, COUNT(DISTINCT component_material) AS total_components,
       MAX(bom_level) AS max_depth,
       CAST(COALESCE(SUM(extended_cost_usd), 0) AS DECIMAL(38,2)) AS total_bom_cost_usd,
       COUNT(*) FILTER (WHERE lifecycle_status = 'OBSOLETE') AS obsolete_components,
       COUNT(*) FILTER (WHERE lifecycle_status = 'BLOCKED') AS blocked_components,
       COUNT(*) FILTER (WHERE is_phantom = 'Y') AS phantom_components
FROM c GROUP BY root_material
"""

IMPACT_SQL = f"""
WITH c AS ({COSTED_EXPLOSION_SQL})
SELECT component_material, component_description, lifecycle_status,
       COUNT(DISTINCT root_material) AS affected_finished_goods,
       array_to_string(list_sort(list(DISTINCT root_material)), ',') AS finished_goods_list
FROM c WHERE lifecycle_status IN ('OBSOLETE', 'BLOCKED', 'DISCONTINUED')
GROUP BY component_material, component_description, lifecycle_status
"""

IMPACT_COUNTS_SQL = f"""
WITH c AS ({COSTED_EXPLOSION_SQL})
SELECT component_material, component_description, lifecycle_status,
       COUNT(DISTINCT root_material) AS affected_finished_goods
FROM c WHERE lifecycle_status IN ('OBSOLETE', 'BLOCKED', 'DISCONTINUED')
GROUP BY component_material, component_description, lifecycle_status
"""

TOP_COST_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_bom_cost_usd DESC NULLS LAST, root_material)
            AS INTEGER) AS cost_rank, *
FROM ({COST_ROLLUP_SQL}) r
ORDER BY cost_rank LIMIT 10
"""

TOP_IMPACT_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY affected_finished_goods DESC, component_material,
            lifecycle_status, component_description NULLS FIRST) AS INTEGER) AS impact_rank, *
FROM ({IMPACT_SQL}) i
ORDER BY impact_rank LIMIT 5
"""

CYCLE_REPORT_SQL = f"""
SELECT root_material AS material_id, MIN(bom_level) AS shortest_cycle_level,
       COUNT(*) AS cycle_paths
FROM ({EXPLODE_SQL}) p WHERE root_material = component_material
GROUP BY root_material
"""

LEAF_COST_ROLLUP_SQL = f"""
WITH c AS ({COSTED_EXPLOSION_SQL}),
parents AS (
  SELECT DISTINCT h.parent_material FROM bom_header h JOIN bom_item i
    ON h.bom_number = i.bom_number
  WHERE h.bom_status = 'ACTIVE' AND h.valid_from <= DATE '2024-12-31'
    AND h.valid_to >= DATE '2024-12-31')
SELECT root_material,
       COUNT(*) FILTER (WHERE p.parent_material IS NULL) AS leaf_rows,
       CAST(COALESCE(SUM(extended_cost_usd) FILTER (WHERE p.parent_material IS NULL), 0)
            AS DECIMAL(38,2)) AS leaf_cost_usd
FROM c LEFT JOIN parents p ON p.parent_material = c.component_material
GROUP BY root_material
"""

SCRAP_ADJUSTED_COST_SQL = """
WITH RECURSIVE edges AS (
  SELECT h.parent_material, i.component_material,
         CAST(i.quantity * (1 + COALESCE(i.scrap_factor, 0)) AS DECIMAL(20,6)) AS quantity
  FROM bom_header h JOIN bom_item i ON h.bom_number = i.bom_number
  WHERE h.bom_status = 'ACTIVE' AND h.valid_from <= DATE '2024-12-31'
    AND h.valid_to >= DATE '2024-12-31'
), paths AS (
  SELECT parent_material AS root_material, 1 AS bom_level, component_material,
         CAST(quantity AS DECIMAL(24,6)) AS q FROM edges
  UNION ALL
  SELECT p.root_material, p.bom_level + 1, e.component_material,
         CAST(ROUND(p.q * e.quantity, 6) AS DECIMAL(24,6))
  FROM paths p JOIN edges e ON e.parent_material = p.component_material
  WHERE p.bom_level < 5
)
SELECT root_material,
       CAST(COALESCE(SUM(ROUND(q * COALESCE(m.standard_cost_usd, 0), 2)), 0) AS DECIMAL(38,2))
         AS scrap_adjusted_cost_usd
FROM paths LEFT JOIN material_master m ON m.material_id = paths.component_material
GROUP BY root_material
"""

EXPLODE_BY_PLANT_USAGE_SQL = EXPLODE_SQL.replace(
    "WHERE h.bom_status = 'ACTIVE'",
    "WHERE h.plant = 'US01' AND h.bom_usage = '1' AND h.bom_status = 'ACTIVE'")

TRUNCATION_REPORT_SQL = f"""
WITH p AS ({EXPLODE_SQL}),
parents AS (
  SELECT DISTINCT h.parent_material FROM bom_header h JOIN bom_item i
    ON h.bom_number = i.bom_number
  WHERE h.bom_status = 'ACTIVE' AND h.valid_from <= DATE '2024-12-31'
    AND h.valid_to >= DATE '2024-12-31')
SELECT root_material, count(*) AS cut_paths,
       count(DISTINCT component_material) AS cut_components
FROM p JOIN parents x ON x.parent_material = p.component_material
WHERE p.bom_level = 5
GROUP BY root_material
"""
