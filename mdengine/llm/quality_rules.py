"""Filter texts by quality measures whose cutoffs follow the corpus.

What is odd in one language or source is normal in another.  So the values of
each measure are summed up per language and source in quantile sketches, which
merge without loss of accuracy, and a text fails if it lies far above the
middle half of its own group.  Groups with few texts take the merged sketch of
their language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Measures and the least distance from the middle half to the cutoff, for groups whose texts are all alike.
MEASURES = {
    "symbol_share": 0.02,
    "duplicate_line_share": 0.05,
    "repeat_share": 0.05,
    "capital_share": 0.03,
}
SPREADS = 6.0
"""Cutoffs lie this many times the width of the middle half above it."""
FREE_LINES, FREE_WORDS = 2, 30
"""Duplicate lines and repeated words that the shares leave out: a line said again is a large part of a short text."""
LEAST_TEXTS = 200


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _repeat_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur more than once in the text."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(all_: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(all_, i)["h"] == F.get(all_, j)["h"], F.lit(False))
            places = F.sequence(F.lit(0), F.size(all_) - 1)
            return F.sort_array(F.transform(F.filter(places, lambda i: same(i, i - 1) | same(i, i + 1)),
                                            lambda i: F.get(all_, i)["i"]))
        none = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(_with(ordered, repeated), none, lambda s, i: F.struct(
            (s["total"] + i + WINDOW - F.greatest(i, s["end"])).alias("total"), (i + WINDOW).alias("end")),
            lambda s: s["total"])

    def count(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, _with(F.transform(words, lambda w: F.xxhash64(w)), count)).otherwise(0)


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules work on, in place of columns of their names.

    ``n_words`` (runs of characters other than ASCII white space), ``word_chars``,
    ``n_symbols``, ``n_capitals``, ``n_lines`` (with a word), ``n_dup_lines`` (equal to
    an earlier one) and ``n_repeat_words``.  All are 0 for a null or empty text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(F.translate(text, WHITE, " " * len(WHITE)), " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, WHITE) != "")
    size = lambda column: F.length(column).cast("long")
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"), size(_without(text, WHITE)).alias("word_chars"),
        (size(text) - size(_without(text, SYMBOLS))).alias("n_symbols"),
        (size(text) - size(_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))).alias("n_capitals"),
        _with(lines, lambda l: F.struct(F.size(l).cast("long").alias("n_lines"), (
            F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"))).alias("lines"),
        _with(words, _repeat_words).cast("long").alias("n_repeat_words"))
    rows = docs.withColumn("_counts", counts)
    return rows.withColumns({
        **{n: F.col(f"_counts.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_capitals", "n_repeat_words")},
        **{n: F.col(f"_counts.lines.{n}") for n in ("n_lines", "n_dup_lines")}}).drop("_counts")


def _shares() -> dict[str, Column]:
    share = lambda part, whole, free=0: F.when(
        F.col(part) > free, (F.col(part) - free) / F.col(whole)).otherwise(F.lit(0.0))
    return {"symbol_share": share("n_symbols", "word_chars"),
            "duplicate_line_share": share("n_dup_lines", "n_lines", FREE_LINES),
            "repeat_share": share("n_repeat_words", "n_words", FREE_WORDS),
            "capital_share": share("n_capitals", "word_chars")}


def learn_cutoffs(measured: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    """One row per language and source with a cutoff for every measure.

    A cutoff lies above the middle half of the group by a multiple of its width, but
    at most half way to 1, so that a text of nothing else fails in uneven groups too."""
    names = list(MEASURES)
    groups = measured.groupBy(F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source")).agg(
        F.count(F.lit(1)).alias("_texts"), *[F.kll_sketch_agg_double(n).alias(n) for n in names])
    groups = materialize(groups, "quality-sketches")
    langs = groups.groupBy(F.col("_lang").alias("_whole")).agg(
        *[F.kll_merge_agg_double(n).alias(f"{n}_all") for n in names])

    def cutoff(name: str) -> Column:
        sketch = F.when(F.col("_texts") >= LEAST_TEXTS, F.col(name)).otherwise(F.col(f"{name}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(F.lit(MEASURES[name]), SPREADS * (high - low))
        return F.least(high + spread, (1 + high) / 2).alias(f"_{name}_cutoff")
    return groups.join(langs, F.col("_lang").eqNullSafe(F.col("_whole"))).select(
        "_lang", "_source", *map(cutoff, names))


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  least_words: int = 20, most_repeats: int = 30) -> DataFrame:
    """Add the counts of :func:`measure_texts`, ``base_failed`` and ``kept`` to the rows' other columns.

    ``base_failed`` holds for texts of fewer than ``least_words`` words, or with more
    than ``most_repeats`` percent of them in repeated windows.  ``kept`` holds for the
    others, unless a measure lies above the cutoff of their language and source;
    a null language or source is a group like any other.  The text column is
    left out of the result.  Repeated rows are each judged, and count as often;
    an empty table gives no rows.
    """
    rows = measure_texts(docs, text_col).drop(text_col, "base_failed", "kept").withColumns(_shares())
    rows = materialize(rows, "quality-measures")
    cutoffs = materialize(learn_cutoffs(rows, lang_col, source_col), "quality-cutoffs")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    within = F.lit(True)
    for name in MEASURES:
        within &= F.col(name) <= F.col(f"_{name}_cutoff")
    return (rows.join(cutoffs, F.col(lang_col).eqNullSafe(F.col("_lang"))
                      & F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumns({"base_failed": failed, "kept": ~failed & within})
            .drop("_lang", "_source", *(f"_{n}_cutoff" for n in MEASURES)))
