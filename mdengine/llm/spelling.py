"""Group words that differ by one letter, and name the usual spelling of each.

The words form an acceptor, an automaton whose paths spell exactly them, with
states that allow the same endings merged into one.  Composed with a
transducer that makes one edit, and with the acceptor again, it accepts the
pairs of words one edit apart.

The pairs are listed state by state.  Where two words first differ, they are
still in the same state, and behind the edit they are again.  So the words are
dealt out by what stands before and behind a window that holds the difference:
one half of the word each, at first.  A window whose words are too many for one
task is halved again, down to a single letter.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, materialize_counted

LETTERS = re.compile("[a-zÀ-ÿ]+")
END = "."
"""Stands behind the last letter, so that a word with one letter more differs in a letter, too."""
CROWDED = 20_000
"""Words that one window may hold."""
_WORDS_AT_ONCE = 400_000
_LONG_TEXT = 1_000_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words in bounded tables; a word may be in several of them."""
    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])
    counts = Counter()
    for batch in batches:
        for text in batch.column(0):
            text = (text.as_py() or "").encode().lower().decode()
            counts.update(LETTERS.findall(text) if len(text) < _LONG_TEXT else (m[0] for m in LETTERS.finditer(text)))
            if len(counts) > _WORDS_AT_ONCE:
                yield table()
                counts = Counter()
    yield table()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of Latin letters occurs; A to Z count as lower case, accented letters as written."""
    return (docs.select(F.col(text_col).cast("string")).mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class State:
    """A state of an acceptor: where each letter leads, and how many words end before that path."""

    __slots__ = ("arcs", "words")

    def __init__(self, arcs: dict[str, tuple[State, int]], words: int):
        self.arcs, self.words = arcs, words


class Acceptors:
    """Minimal acceptors that share their states, so equal endings are the same state in all of them."""

    def __init__(self):
        self.last = State({}, 1)
        self.known = {}

    def of(self, words: list[str]) -> State:
        """The first state of an acceptor of distinct sorted words of equal length."""
        length = len(words[0])
        shared = [-1, *(len(os.path.commonprefix(pair)) for pair in zip(words, words[1:]))]
        states = {i: self.last for i in range(len(words))}
        for depth in range(length - 1, -1, -1):
            above, arcs = {}, {}
            for i, state in states.items():
                if shared[i] < depth:
                    first, arcs, size = i, {}, 0
                    above[first] = arcs
                arcs[words[i][depth]] = state, size
                size += state.words
            states = {i: self._state(arcs) for i, arcs in above.items()}
        return states[0]

    def _state(self, arcs: dict[str, tuple[State, int]]) -> State:
        key = tuple((letter, id(state)) for letter, (state, _) in arcs.items())
        if key not in self.known:
            self.known[key] = State(arcs, sum(state.words for state, _ in arcs.values()))
        return self.known[key]


def _same_endings(a: State, b: State, i: int, j: int) -> Iterator[tuple[int, int]]:
    """Pairs of words that go on alike from two states, by number."""
    stack = [(a, b, i, j)]
    while stack:
        a, b, i, j = stack.pop()
        if a is b:
            yield from ((i + k, j + k) for k in range(a.words))
        else:
            for letter, (after, before) in a.arcs.items():
                if letter in b.arcs:
                    other, other_before = b.arcs[letter]
                    stack.append((after, other, i + before, j + other_before))


def replacements(start: State) -> Iterator[tuple[int, int]]:
    """Pairs of words that differ in one letter."""
    stack = [(start, 0)]
    while stack:
        state, i = stack.pop()
        if state.words > 1:
            for (a, before), (b, other_before) in combinations(state.arcs.values(), 2):
                yield from _same_endings(a, b, i + before, i + other_before)
            stack.extend((after, i + before) for after, before in state.arcs.values())


def insertions(start: State, longer: State) -> Iterator[tuple[int, int]]:
    """Pairs of a word and one that has a letter more.

    Where a doubled letter could be either of two, the edit is at the last possible place."""
    stack = [(start, longer, 0, 0)]
    while stack:
        a, b, i, j = stack.pop()
        for letter, (skipped, skipped_before) in b.arcs.items():
            for following, (other, other_before) in skipped.arcs.items():
                if following != letter and following in a.arcs:
                    after, before = a.arcs[following]
                    yield from _same_endings(after, other, i + before, j + skipped_before + other_before)
            if letter in a.arcs:
                after, before = a.arcs[letter]
                stack.append((after, skipped, i + before, j + skipped_before))


def _near_words(rows: list[tuple]) -> Iterator[tuple]:
    """Per word of one window: the number of near words, and the most frequent of them."""
    short, longer = [], []
    for _, low, high, more, word, n in rows:
        (longer if more else short).append(((word + END)[low:high + more], word, n))
    if not short or len(rows) == 1:
        return
    short, longer, acceptors = sorted(short), sorted(longer), Acceptors()
    start, words = acceptors.of([w[0] for w in short]), short + longer
    pairs = [replacements(start)]
    if longer:
        pairs.append((i, j + len(short)) for i, j in insertions(start, acceptors.of([w[0] for w in longer])))
    near, best = defaultdict(int), {}
    for found in pairs:
        for pair in found:
            for i, j in (pair, pair[::-1]):
                near[i] += 1
                rank = -words[j][2], words[j][1]
                if i not in best or rank < best[i]:
                    best[i] = rank
    for i, (n, word) in best.items():
        yield words[i][1], near[i], n, word


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def result(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * 4
        kinds = pa.string(), pa.int64(), pa.int64(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["word", "n_near", "minus_n", "near_word"])
    found = []
    for _, group in groupby(rows(), key=lambda row: row[0]):
        found.extend(_near_words(list(group)))
        if len(found) > 10_000:
            yield result(found)
            found = []
    yield result(found)


def _surroundings() -> Column:
    """What a word has before and behind its window, with the window's place and the shorter word's length."""
    behind = F.col("high") + F.col("more") + 1
    return F.concat_ws(END, F.length("word") - F.col("more"), "low", "high", F.expr("substring(word, 1, low)"),
                       F.substring("word", behind, F.length("word")))


def _halved(windows: DataFrame) -> DataFrame:
    """Both halves of every window."""
    middle = F.expr("(low + high + 1) div 2").cast("int")
    halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
    return (windows.withColumn("half", F.explode(halves)).select("word", "n", "more", "half.low", "half.high")
            .withColumn("around", _surroundings()))


def near_words(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Per word: how many others are one letter away, and the most frequent of them (the first by
    code points among equals).  ``words`` has distinct ``word`` and ``n``.  Words with none are left out."""
    # A word meets those of its own length, and as the longer one those with a letter less.
    windows = _halved(words.withColumn("more", F.explode(F.array(F.lit(0), F.lit(1)))).withColumns(
        {"low": F.lit(0), "high": (F.length("word") + 1 - F.col("more")).cast("int")}).filter("high > 0"))
    while True:
        full, seen = materialize_counted(windows.filter("high - low > 1").groupBy("around").count()
                                         .filter(F.col("count") > crowded).select("around"), "spelling-crowded")
        if not seen["rows"]:
            break
        windows = materialize(windows.join(full, "around", "left_anti").unionByName(
            _halved(windows.join(full, "around", "left_semi"))), "spelling-windows")
    found = (windows.select("around", "low", "high", "more", "word", "n").repartition("around").sortWithinPartitions("around")
             .mapInArrow(_compose, "word string, n_near long, minus_n long, near_word string"))
    best = F.min(F.struct("minus_n", "near_word"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near_word").alias("near_word"), (-F.col("best.minus_n")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.  Every round doubles the steps taken."""
    steps = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps, seen = materialize_counted(
            steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"),
            "spelling-roots", {"moved": F.count("next")})
        if not seen["moved"]:
            return steps.drop("next")
        steps = steps.drop("next")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_times: int = 3,
                      dominance: int = 2) -> DataFrame:
    """The words of all texts, each with its usual spelling.

    Words are runs of Latin letters with at least ``least_letters`` letters that occur at least
    ``least_times`` times.  Two are near if one letter is inserted, deleted or replaced.  A
    word's ``form`` is its most frequent near word (the first by code points among equals), if
    that is at least ``dominance`` times as frequent; ``dominance`` must be over 1.  Returns
    ``word``, ``form`` (or null), ``root`` (the last of the forms one after the other, or the
    word itself), ``n``, ``n_near`` and ``form_n``.  Null texts have no words, repeated rows
    count again, and an empty table has no words.
    """
    words = materialize(count_words(docs, text_col).filter((F.col("n") >= least_times) & (F.length("word") >= least_letters)),
                        "spelling-words")
    usual = F.col("near_n") >= dominance * F.col("n")
    formed = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
