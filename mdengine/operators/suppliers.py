"""Supplier deduplication: match keys, duplicate ranking, golden records,
duplicate clusters and pairs of similar names.

A supplier registered twice differs in case, spacing or the words
Corporation/Supplies; normalizing the name and pairing it with the country
gives a match key.  Within a key the oldest record is the golden record and
the rest are duplicate candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import blank, match_key, normalize_name
from .graph import connected_components
from ..session import materialize
from .ranking import row_number_within

DUPLICATE_RULE_ID = "SUP-DUP-001"
DUPLICATE_DETAIL = "Potential duplicate: same normalized name + country"


def with_match_keys(df: DataFrame, name: str = "sup_name", country: str = "country") -> DataFrame:
    """Add ``name_normalized`` and ``dedup_key``."""
    return (df.withColumn("name_normalized", normalize_name(name))
            .withColumn("dedup_key", match_key("name_normalized", country)))


def rank_duplicates(keyed: DataFrame, key: str = "dedup_key", created: str = "created_date",
                    tie_break: str = "sup_id") -> DataFrame:
    """``dedup_rank`` within each key, oldest first (null dates last, ties by
    id), and ``is_duplicate_candidate`` for ranks above 1.  Rows without a key
    rank 1 each and never enter the ranking shuffle."""
    with_key = keyed.filter(F.col(key).isNotNull())
    without = keyed.filter(F.col(key).isNull()).withColumn("dedup_rank", F.lit(1))
    ranked = row_number_within(with_key, [key],
                               [F.col(created).asc_nulls_last(), F.col(tie_break).asc_nulls_last()],
                               "dedup_rank")
    return (ranked.unionByName(without)
            .withColumn("is_duplicate_candidate", F.col("dedup_rank") > 1))


def duplicate_exceptions(ranked: DataFrame) -> DataFrame:
    """The SUP-DUP-001 exception rows: every duplicate candidate."""
    return (ranked.filter("is_duplicate_candidate")
            .select("sup_id", "sup_name", "country", "tax_id", "dedup_key", "dedup_rank",
                    F.lit(DUPLICATE_RULE_ID).alias("rule_id"),
                    F.lit(DUPLICATE_DETAIL).alias("detail")))


def golden_records(ranked: DataFrame) -> DataFrame:
    """The first record of each key, whole and unmerged."""
    return ranked.filter(~F.col("is_duplicate_candidate"))


def duplicate_clusters(keyed: DataFrame, node: str = "sup_id", key: str = "dedup_key",
                       tax_id: str = "tax_id") -> DataFrame:
    """Clusters of records linked by an equal match key or an equal non-blank
    tax id, through any chain of links.  ``cluster_id`` is the smallest id in
    the cluster and ``cluster_size`` the number of distinct ids in it."""
    nodes = keyed.select(F.col(node).alias("node")).filter(F.col("node").isNotNull()).distinct()
    by_key = keyed.select(F.col(node).alias("node"),
                          F.concat(F.lit("K:"), F.col(key)).alias("token"))
    by_tax = (keyed.filter(~blank(tax_id))
              .select(F.col(node).alias("node"), F.concat(F.lit("T:"), F.col(tax_id)).alias("token")))
    comp = connected_components(nodes, by_key.unionByName(by_tax))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias(node), F.col("component").alias("cluster_id"),
                    "cluster_size"))


GRAM, EDITS = 2, 2
"""Names are compared by runs of two letters; up to two letters may differ."""
LETTERS_PER_EDIT = 5


def _rarest_letter_groups(names: DataFrame) -> DataFrame:
    """Tokens that two names at most ``EDITS`` letters apart are sure to share.

    One edit changes at most ``GRAM`` groups of letters.  So if each name keeps only its
    ``GRAM * EDITS + 1`` rarest ones, by the same order, two such names still have one in
    common.  Groups that a name repeats are numbered.  Names made of common groups alone
    have few others like them, as all their groups would have to be common."""
    padded = F.concat(F.lit("^"), F.col("name_normalized"), F.lit("$"))
    groups = F.transform(F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, F.lit(GRAM)))
    numbered = F.transform(groups, lambda g, i: F.concat(
        g, F.size(F.filter(F.slice(groups, 1, i + 1), lambda other: other == g)).cast("string")))
    held = names.select("dedup_key", F.explode(numbered).alias("token"))
    common = held.groupBy("token").agg(F.count(F.lit(1)).alias("names"))
    # A name has few groups, so its own list is short however many names there are.
    return (held.join(common, "token").groupBy("dedup_key")
            .agg(F.slice(F.sort_array(F.collect_list(F.struct("names", "token"))), 1, GRAM * EDITS + 1).alias("rarest"))
            .select("dedup_key", F.explode("rarest.token").alias("token")))


def _letters_apart(a: F.Column, b: F.Column) -> F.Column:
    """How the letters of two names differ: ``typo`` for one edit or a swap of neighbours,
    ``typos`` for two edits in names long enough for that; null for more."""
    places = F.sequence(F.lit(1), F.length(a) - 1)
    swapped = F.exists(places, lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    edits = F.levenshtein(a, b, EDITS)
    long_enough = F.least(F.length(a), F.length(b)) >= EDITS * LETTERS_PER_EDIT
    return (F.when(edits == 1, "typo").when((edits == 2) & (F.length(a) == F.length(b)) & (F.length(a) > 1) & swapped, "typo")
            .when((edits == 2) & long_enough, "typos"))


def fuzzy_name_pairs(keyed: DataFrame) -> DataFrame:
    """Pairs of supplier names in one country that are similar but not equal.

    ``kind`` is ``typo`` (one edit apart, or two neighbouring letters swapped), ``typos``
    (two edits apart, for names of ten letters or more) or ``reordered`` (the same words in
    another order).  Names with different digits are different companies and never pair.
    Candidates share a rare group of letters (:func:`_rarest_letter_groups`) or all words,
    and each pair is then checked.  ``same_tax_id``
    tells whether suppliers of the two names also share a tax id, which makes
    a duplicate much likelier.  ``suppliers_a`` and ``suppliers_b`` count the records."""
    keyed = keyed.filter(F.col("dedup_key").isNotNull())
    names = materialize(keyed.groupBy("dedup_key", "name_normalized", "country")
                        .agg(F.count_distinct("sup_id").alias("suppliers")), "fuzzy-names")
    words = F.array_join(F.array_sort(F.split("name_normalized", " ")), " ")
    # Names of a single letter may share no group.
    single = names.filter(F.length("name_normalized") == 1).select("dedup_key", F.lit("single"))
    tokens = (_rarest_letter_groups(names).union(single)
              .union(names.select("dedup_key", F.concat(F.lit("words "), words))))
    # The digits and the country are part of every token, which keeps its names few.
    place = F.xxhash64("token", F.regexp_replace("name_normalized", "[^0-9]", ""), F.coalesce("country", F.lit("")))
    tokens = materialize(names.join(tokens, "dedup_key").withColumn("token", place), "fuzzy-tokens")
    a, b = (tokens.select("token", *[F.col(c).alias(f"{c}_{side}") for c in tokens.columns if c != "token"])
            for side in "ab")
    name_a, name_b = F.col("name_normalized_a"), F.col("name_normalized_b")
    digits = lambda name: F.regexp_replace(name, "[^0-9]", "")
    kind = F.when(digits(name_a) == digits(name_b), F.coalesce(_letters_apart(name_a, name_b), F.when(
        F.array_sort(F.split(name_a, " ")) == F.array_sort(F.split(name_b, " ")), "reordered")))
    near = F.abs(F.length(name_a) - F.length(name_b)) <= EDITS
    pairs = (a.join(b, "token").filter((F.col("dedup_key_a") < F.col("dedup_key_b")) & near).drop("token")
             .withColumn("kind", kind).filter("kind is not null").distinct())
    taxed = keyed.filter(~blank("tax_id")).select("dedup_key", "tax_id").distinct()
    proof = (pairs.select("dedup_key_a", "dedup_key_b")
             .join(taxed.withColumnRenamed("dedup_key", "dedup_key_a"), "dedup_key_a")
             .join(taxed.withColumnRenamed("dedup_key", "dedup_key_b"), ["dedup_key_b", "tax_id"])
             .select("dedup_key_a", "dedup_key_b").distinct().withColumn("same_tax_id", F.lit(True)))
    return pairs.join(proof, ["dedup_key_a", "dedup_key_b"], "left").select(
        "dedup_key_a", "dedup_key_b", F.col("country_a").alias("country"), name_a.alias("name_a"),
        name_b.alias("name_b"), "kind", F.coalesce("same_tax_id", F.lit(False)).alias("same_tax_id"),
        "suppliers_a", "suppliers_b")


# Reference SQL (DuckDB dialect): match keys and ranks as a window states them.
# DuckDB's upper() maps the German sharp s to the capital sharp s; full case
# mapping gives "SS", so the SQL spells that step out.
RANKED_SUPPLIERS_SQL = r"""
WITH k AS (
  SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(
              replace(upper(sup_name), 'ẞ', 'SS'),
              '[\s\xa0]+', ' ', 'g'), '\bCORPORATION\b', 'CORP', 'g'),
              '\bSUPPLIES\b', 'SUPPLY', 'g'), ' ') AS name_normalized
  FROM ({standardized}) s),
kk AS (SELECT *, name_normalized || '|' || coalesce(country, '') AS dedup_key FROM k)
SELECT *,
       CAST(CASE WHEN dedup_key IS NULL THEN 1 ELSE row_number() OVER (
            PARTITION BY dedup_key ORDER BY created_date ASC NULLS LAST, sup_id) END AS INTEGER)
         AS dedup_rank
FROM kk
"""


def _ranked_sql() -> str:
    from .standardize import STANDARDIZE_SUPPLIERS_SQL
    return RANKED_SUPPLIERS_SQL.replace("{standardized}", STANDARDIZE_SUPPLIERS_SQL)


DUPLICATE_RANKING_SQL = f"""
SELECT sup_id, sup_name, country, created_date, name_normalized, dedup_key, dedup_rank,
       dedup_rank > 1 AS is_duplicate_candidate
FROM ({_ranked_sql()}) r
"""

SUPPLIER_DUPLICATES_SQL = f"""
SELECT sup_id, sup_name, country, tax_id, dedup_key, dedup_rank, 'SUP-DUP-001' AS rule_id,
       'Potential duplicate: same normalized name + country' AS detail
FROM ({_ranked_sql()}) r WHERE dedup_rank > 1
"""

SUPPLIER_GOLDEN_RECORDS_SQL = f"""
SELECT sup_id, sup_name, site, country, tax_id, payment_terms, currency, risk_cat, certified,
       is_single_source, active, created_date, is_certified, is_active, src_system, load_ts,
       name_normalized, dedup_key, dedup_rank, false AS is_duplicate_candidate
FROM ({_ranked_sql()}) r WHERE dedup_rank = 1
"""
