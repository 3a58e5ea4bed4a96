"""Judge texts with gradient-boosted trees over statistics of each document.

The statistics say how a text is written, not what it says: its length, the
shares of capitals, digits and symbols, and how often words and lines repeat.
Trees are grown on histograms: every statistic is cut into bins of about equal
size, and a split is chosen from sums per bin.  All trees are complete and as
deep as each other, so the whole model is three flat arrays, and numpy walks
many texts down all trees at once.

Only the fit is local to one task, on a sample whose size is a parameter.
Statistics and scores are computed wherever the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import mix, word_hashes

BINS = 64
DEPTH = 4
TREES = 60
RATE = 0.2
SMOOTHING = 1.0
LEAST_WEIGHT = 1.0
_BYTES_AT_ONCE = 1 << 20

CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small_letters": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "stops": b".,;:?",
    "exclamations": b"!",
    "symbols": b"#*$%&|<>{}[]\\^~_=+/@",
    "line_ends": b"\n",
    "accents": bytes(range(0xC0, 0x100)),
}
STATISTICS = ("log_words", "word_length", *CHARACTERS, "distinct_words", "commonest_word", "stutters", "repeated_pairs",
              "repeated_lines")


def _repeats(keys: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct keys each text has, and how often its commonest one occurs."""
    mixed = mix(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, times = np.unique(mixed, return_index=True, return_counts=True)
    commonest = np.zeros(texts, np.int64)
    np.maximum.at(commonest, owner[first], times)
    return np.bincount(owner[first], minlength=texts), commonest


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all 0 for a null, empty or blank one."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, words = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), words)
    some_words, some_bytes = np.maximum(words, 1), np.maximum(np.diff(offsets), 1)
    columns = [np.log1p(words), np.diff(offsets) / some_words]
    for characters in CHARACTERS.values():
        among = np.zeros(256, bool)
        among[list(characters)] = True
        total = np.concatenate([[0], np.cumsum(among[data])])
        columns.append((total[offsets[1:]] - total[offsets[:-1]]) / some_bytes)
    distinct, commonest = _repeats(hashes, owner, len(texts))
    together = owner[1:] == owner[:-1]
    stutters = np.bincount(owner[1:][together & (hashes[1:] == hashes[:-1])], minlength=len(texts))
    pairs, pair_owner = mix(hashes[:-1])[together] + hashes[1:][together], owner[1:][together]
    repeated = np.maximum(words - 1, 0) - _repeats(pairs, pair_owner, len(texts))[0]
    lines = [[line for line in text.split("\n") if line.strip()] for text in texts.to_pylist()]
    columns += [distinct / some_words, commonest / some_words, stutters / some_words, repeated / some_words,
                np.array([1 - len(set(l)) / len(l) if l else 0.0 for l in lines])]
    rows = np.stack(columns, axis=1)
    rows[words == 0] = 0
    return rows.astype(np.float32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("_text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _BYTES_AT_ONCE)) + 1
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(first, last - first)
            rows = text_statistics(part.column("_text"))
            starts = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
            kept = part.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.ListArray.from_arrays(starts, rows.ravel())],
                                             names=[*kept.schema.names, "statistics"])


def describe_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Put an array of ``STATISTICS`` in place of the text of every row.

    A null text counts as empty.  A column named ``statistics`` is replaced."""
    rows = docs.withColumn("_text", F.col(text_col).cast("string")).drop(text_col, "statistics")
    kept = [f for f in rows.schema.fields if f.name != "_text"]
    return rows.select(*[f.name for f in kept], "_text").mapInArrow(
        _describe, T.StructType([*kept, T.StructField("statistics", T.ArrayType(T.FloatType()))]))


@dataclass
class Trees:
    """Complete binary trees as flat arrays, one row per tree.

    Node ``i`` sends a text to node ``2i + 2`` if its statistic ``features[i]``
    is over ``thresholds[i]``, else to ``2i + 1``; the last level indexes ``leaves``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for every row of statistics."""
        total = np.full(len(rows), self.start)
        if len(self.leaves):
            trees, texts = np.arange(len(self.leaves)), np.arange(len(rows))[:, None]
            node = np.zeros((len(rows), len(trees)), np.int64)
            for _ in range(self.leaves.shape[1].bit_length() - 1):
                right = rows[texts, self.features[trees, node]] > self.thresholds[trees, node]
                node = 2 * node + 1 + right
            total += self.leaves[trees, node - self.features.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grow_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees one after the other, each to what those before it leave unexplained."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])).astype(np.float32) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], axis=1)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    margin = np.full(len(labels), np.log(share / (1 - share)))
    start, inner = float(margin[0]), (1 << DEPTH) - 1
    features, thresholds = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf, np.float32)
    leaves = np.zeros((TREES, inner + 1))
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            cut = np.full(width, BINS)
            for feature, edge in enumerate(edges):
                place = (node - first) * BINS + binned[:, feature]
                slopes, weights = (np.cumsum(np.bincount(place, weights=v, minlength=width * BINS).reshape(width, BINS), axis=1)
                                   for v in (slope, weight))
                worth = lambda s, w: s * s / (w + SMOOTHING)
                gain = (worth(slopes, weights) + worth(slopes[:, -1:] - slopes, weights[:, -1:] - weights)
                        - worth(slopes[:, -1:], weights[:, -1:]))[:, :len(edge)]
                gain[np.minimum(weights, weights[:, -1:] - weights)[:, :len(edge)] < LEAST_WEIGHT] = 0
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    better = gain[np.arange(width), at] > best
                    best[better], cut[better] = gain[np.arange(width), at][better], at[better]
                    features[tree, first:first + width][better] = feature
                    thresholds[tree, first:first + width][better] = edge[at[better]]
            right = binned[np.arange(len(node)), features[tree, node]] > cut[node - first]
            node = 2 * node + 1 + right
        slopes, weights = (np.bincount(node - inner, weights=v, minlength=inner + 1) for v in (slope, weight))
        leaves[tree] = RATE * slopes / (weights + SMOOTHING)
        margin += leaves[tree, node - inner]
    return Trees(features, thresholds, leaves, start)


def learn_quality(labelled: DataFrame, label_col: str = "label", sample_rows: int = 20_000) -> Trees:
    """Fit trees to the ``statistics`` of labelled rows (label 1: good, 0: bad).

    All rows take part up to ``sample_rows``; of more, about that many, chosen
    evenly.  Rows without a label are skipped.  Without any rows, every text scores 0.5."""
    rows = labelled.filter(F.col(label_col).isNotNull()).select("statistics", F.col(label_col).cast("int").alias("label"))
    share = sample_rows / max(1, rows.count())
    if share < 1:
        rows = rows.filter(F.pmod(F.xxhash64("statistics"), F.lit(1_000_000)) < int(share * 1_000_000))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            values = table.column("statistics").combine_chunks().flatten().to_numpy()
            order = np.lexsort([*values.reshape(table.num_rows, -1).T, table.column("label").to_numpy()])
            trees = grow_trees(values.reshape(table.num_rows, -1)[order], table.column("label").to_numpy()[order])
            yield pa.RecordBatch.from_pydict(
                {"features": pa.array([trees.features.ravel()]), "thresholds": pa.array([trees.thresholds.ravel()]),
                 "leaves": pa.array([trees.leaves.ravel()]), "start": pa.array([trees.start])})

    schema = "features array<long>, thresholds array<float>, leaves array<double>, start double"
    fitted = rows.repartition(1).mapInArrow(fit, schema).collect()
    if not fitted:
        return Trees(np.zeros((0, 0), np.int64), np.zeros((0, 0), np.float32), np.zeros((0, 0)), 0.0)
    shape = lambda values, kind: np.array(values, kind).reshape(TREES, -1)
    return Trees(shape(fitted[0].features, np.int64), shape(fitted[0].thresholds, np.float32),
                 shape(fitted[0].leaves, np.float64), fitted[0].start)


def score_quality(described: DataFrame, trees: Trees) -> DataFrame:
    """Put ``quality_score`` (0 to 1, higher is better) in place of the ``statistics`` of every row.

    Repeated rows get equal scores; an empty table stays empty."""
    kept = [f for f in described.schema.fields if f.name not in ("statistics", "quality_score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))
            rest = batch.drop_columns(["statistics"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(trees.score(rows))],
                                             names=[*rest.schema.names, "quality_score"])
    return described.select(*[f.name for f in kept], "statistics").mapInArrow(
        run, T.StructType([*kept, T.StructField("quality_score", T.DoubleType())]))
