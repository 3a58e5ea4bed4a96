"""Tell the language of texts with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  Three letters in a
row are bound into one vector: the first letter's shifted by two places, the
second's by one and the third's as it is, multiplied.  The sum over a text is
its profile, and the sum over a language's texts the prototype.  A text gets
the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = 1024
NO_LANGUAGE = "und"
_BATCH_CHARS, _BATCH_TEXTS = 400_000, 256
_GRAMS_AT_ONCE = 2048
_SPACE = 32


@cache
def letter_vector(code: int) -> np.ndarray:
    """The random vector of a letter (or of the gap between words), the same everywhere."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


@cache
def _letter(code: int) -> int:
    """The lower-case letter of a character, or a gap for anything else."""
    char = chr(code)
    return ord(char.lower()[0]) if char.isalpha() else _SPACE


def _letters(text: str) -> np.ndarray:
    """Letters of a text with single gaps between words and at both ends."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    if codes.max() < 0x3000:
        codes = _table()[codes]
    else:
        distinct, index = np.unique(codes, return_inverse=True)
        codes = np.array([_letter(int(c)) for c in distinct], np.uint32)[index]
    gap = codes == _SPACE
    return codes[~(gap & np.concatenate([[False], gap[:-1]]))]


@cache
def _table() -> np.ndarray:
    return np.array([_letter(c) for c in range(0x3000)], np.uint32)


def profiles(texts: list[str]) -> np.ndarray:
    """One profile per text; texts without a letter have all zeros."""
    letters = [_letters(t) for t in texts]
    sizes = [len(x) for x in letters]
    alphabet, codes = np.unique(np.concatenate(letters), return_inverse=True)
    base = len(alphabet)
    owner = np.repeat(np.arange(len(texts)), sizes)
    grams = (codes[:-2] * base + codes[1:-1]) * base + codes[2:] if len(codes) > 2 else np.empty(0, np.int64)
    inside = owner[2:] == owner[:-2]
    distinct, index = np.unique(grams[inside], return_inverse=True)
    counts = np.bincount(owner[2:][inside] * len(distinct) + index, minlength=len(texts) * len(distinct))
    counts = counts.reshape(len(texts), len(distinct))
    third = np.stack([letter_vector(int(c)) for c in alphabet])
    first, second = np.roll(third, 2, axis=1), np.roll(third, 1, axis=1)
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(distinct), _GRAMS_AT_ONCE):
        part = distinct[start:start + _GRAMS_AT_ONCE]
        bound = first[part // (base * base)] * second[part // base % base] * third[part % base]
        found += counts[:, start:start + len(part)].astype(np.float32) @ bound.astype(np.float32)
    return found


def _portions(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of batches with a limited number of characters, and the texts in the given column."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_TEXTS):
            part = batch.slice(start, _BATCH_TEXTS)
            texts = [t or "" for t in part.column(column).cast(pa.string()).to_pylist()]
            first = size = 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= _BATCH_CHARS or i == len(texts) - 1:
                    yield part.slice(first, i + 1 - first), texts[first:i + 1]
                    first, size = i + 1, 0


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the profiles of each language in this task, every text with the same weight."""
    sums = defaultdict(lambda: np.zeros(DIMENSIONS))
    for part, texts in _portions(batches, 1):
        rows = profiles(texts)
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        for lang, row in zip(part.column(0).to_pylist(), rows):
            sums[lang] += row
    yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                      "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})


def learn_prototypes(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[float]]:
    """One prototype per language: the sum of the profiles of all its texts.

    Rows without a language or text are skipped.  Only one vector per language
    reaches the driver; the sums are added up before and after the shuffle."""
    rows = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sums = (rows.mapInArrow(_bundle, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("vector")))
    return {r["lang"]: [x["value"] for x in r["vector"]] for r in sums.sort("lang").collect()}


def _predict(names: list[str], prototypes: np.ndarray, text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
        for part, texts in _portions(batches, text):
            rows = profiles(texts)
            norms = np.linalg.norm(rows, axis=1)
            cosines = rows @ unit.T / np.maximum(norms, 1e-9)[:, None]
            best = cosines.argmax(axis=1)
            known = [any(map(str.isalpha, t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([names[b] if k else NO_LANGUAGE for b, k in zip(best, known)]),
                 pa.array([min(1.0, max(0.0, float(c[b]))) if k else 0.0 for c, b, k in zip(cosines, best, known)])],
                names=[*part.schema.names, "lang_pred", "lang_score"])
    return run


def predict_language(docs: DataFrame, prototypes: dict[str, list[float]], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (the cosine, from 0 to 1) to every row.

    A text that is null, empty or has no letter is ``und`` with a score of 0, as
    is every text when there are no prototypes.  Equal cosines go to the first
    language by name.  Columns of the two names are replaced;
    repeated rows are each judged, and an empty table stays empty.
    """
    rows = docs.drop("lang_pred", "lang_score")
    if not prototypes:
        return rows.withColumns({"lang_pred": F.lit(NO_LANGUAGE), "lang_score": F.lit(0.0)})
    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])
    names = sorted(prototypes)
    # The texts are read from their own column, as a copy of them would double what goes to Python.
    return rows.mapInArrow(_predict(names, np.array([prototypes[n] for n in names], np.float32),
                                    rows.columns.index(text_col)), schema)
