"""Score texts with an n-gram language model learned from the corpus itself.

The model is a weighted backoff automaton.  Its states are the word sequences
seen in training, up to ``order - 1`` words long.  A state has an arc for each
word that followed it, weighted with that word's smoothed log10 probability,
and one failure arc to the next shorter sequence, weighted with the log10 of
the probability left for words that never followed it.  A text is scored in
one pass from left to right that carries the state along.

Each sequence's probabilities are mixed with those of the next shorter one,
which count as ``strength`` further observations; single words count 0.1
observations more than were seen, with one more word for all unknown ones.
So the probabilities after every state add up to one.

The automaton of a large corpus fits no single machine, so none ever holds
it.  Texts are gathered into blocks of bounded size; every block asks for the
corpus-wide counts of its own n-grams and gets the part of the automaton that
its texts can reach.  Counting is spread over the n-grams' hashes, and a
block sends each distinct n-gram once, however common it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import materialize
from .words import mix, word_hashes

END = np.uint64(0x243F6A8885A308D3)
BLOCK_TOKENS = 1_500_000
SHARD_TOKENS = 400_000
UNSEEN = 0.1

_U64, _I64 = np.uint64, np.int64


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight side by side.

    Most counts are small, which this compression uses and that of shuffles does not."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpack_numbers(data: bytes, dtype: type) -> np.ndarray:
    width, data = np.dtype(dtype).itemsize, zstandard.ZstdDecompressor().decompress(data)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather ``id, training, text`` rows into blocks of encoded tokens."""
    def block() -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        by_count = np.argsort(-np.bincount(tokens), kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[by_count] = np.arange(len(words), dtype=np.uint32)
        row = {"ids": pa.concat_arrays(ids), "training": pa.concat_arrays(training),
               "lengths": pa.array(np.concatenate(lengths))}
        lists = [pa.LargeListArray.from_arrays([0, len(v)], v).cast(pa.list_(v.type)) for v in row.values()]
        return pa.RecordBatch.from_arrays(
            [*lists, pa.array([pack_numbers(words[by_count])], pa.binary()),
             pa.array([pack_numbers(rank[tokens])], pa.binary())],
            names=[*row, "words", "tokens"])

    ids, training, lengths, hashes, size = [], [], [], [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            part = batch.slice(first, 512)
            words, counts = word_hashes(part.column(2))
            ids.append(part.column(0))
            training.append(part.column(1))
            lengths.append(counts + 1)
            hashes.append(np.insert(words, np.cumsum(counts), END))
            size += len(hashes[-1])
            if size >= BLOCK_TOKENS:
                yield block()
                ids, training, lengths, hashes, size = [], [], [], [], 0
    if ids:
        yield block()


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted numbers as their differences, whose upper bytes are mostly zero."""
    return pack_numbers(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, dtype: type) -> np.ndarray:
    return np.cumsum(unpack_numbers(data, dtype), dtype=dtype)


class BlockNgrams:
    """The n-grams that end at each token of a block, as numbers local to the block.

    ``levels[k]`` has the sorted hashes of its distinct (k+1)-grams, the
    position of each token's own among them, and the tokens that have one:
    n-grams reach back to the end token before the text, and no further.
    """

    def __init__(self, words: bytes, tokens: bytes, lengths: np.ndarray, order: int):
        hashes, tokens = unpack_numbers(words, _U64), unpack_numbers(tokens, np.uint32)
        stream = hashes[tokens]
        self.lengths = lengths
        self.place = np.arange(len(stream)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.levels, gram = [], stream
        for level in range(order):
            if level:
                before = np.concatenate([np.array([END], _U64), gram[:-1]])
                gram = mix(before * _U64(0xD6E8FEB86659FD93) + stream + _U64(level))
            valid = self.place >= level - 1
            distinct, own = np.unique(gram[valid], return_inverse=True)
            index = np.zeros(len(stream), _I64)
            index[valid] = own
            self.levels.append((distinct, index, valid))


def _shard_edges(shards: int) -> np.ndarray:
    """Where each shard's range of hashes begins."""
    return np.array([(i << 64) // shards for i in range(shards)], dtype=_U64)


def _requests(order: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams = BlockNgrams(row["words"], row["tokens"], np.array(row["lengths"], _I64), order)
                learn = np.repeat(np.array(row["training"], bool), grams.lengths)
                for level, (distinct, index, valid) in enumerate(grams.levels):
                    counts = np.bincount(index[valid & learn], minlength=len(distinct)).astype(np.uint32)
                    cuts = [*np.searchsorted(distinct, _shard_edges(shards)), len(distinct)]
                    parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                    yield pa.RecordBatch.from_pydict({
                        "level": pa.array([level] * len(parts), pa.int32()),
                        "shard": pa.array([i for i, _, _ in parts], pa.int32()),
                        "block": pa.array([row["block"]] * len(parts), pa.int64()),
                        "hashes": pa.array([pack_sorted(distinct[a:b]) for _, a, b in parts], pa.binary()),
                        "counts": pa.array([pack_numbers(counts[a:b]) for _, a, b in parts], pa.binary())})
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Total the counts of one shard's n-grams and answer each block in its own order.

    One more row, with no block, has the number of distinct n-grams and tokens seen."""
    rows = table.to_pylist()
    hashes = [unpack_sorted(r["hashes"], _U64) for r in rows]
    distinct, index = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.concatenate([unpack_numbers(r["counts"], np.uint32) for r in rows])
    totals = np.bincount(index, weights=counts, minlength=len(distinct)).astype(_I64)
    answers = np.split(totals[index], np.cumsum([len(h) for h in hashes])[:-1])
    level, shard = rows[0]["level"], rows[0]["shard"]
    return pa.table({
        "level": pa.array([level] * (len(rows) + 1), pa.int32()),
        "shard": pa.array([shard] * (len(rows) + 1), pa.int32()),
        "block": pa.array([*(r["block"] for r in rows), None], pa.int64()),
        "totals": pa.array([*map(pack_numbers, answers), None], pa.binary()),
        "distinct": pa.array([None] * len(rows) + [int((totals > 0).sum())], pa.int64()),
        "seen": pa.array([None] * len(rows) + [int(totals.sum())], pa.int64())})


class Automaton:
    """The part of the backoff automaton that one block's texts can reach.

    For the token at each position, ``arcs[k]`` is the weight of its arc from
    the state of the k words before it (NaN without such an arc), and
    ``failures[k]`` the weight of that state's failure arc.
    """

    def __init__(self, grams: BlockNgrams, totals: list[np.ndarray], seen: int, distinct: int,
                 strength: float):
        counts = [np.where(valid, total[index] if len(total) else 0, 0)
                  for total, (_, index, valid) in zip(totals, grams.levels)]
        self.known = counts[0] > 0
        lower = (counts[0] + UNSEEN) / (seen + UNSEEN * (distinct + 1))
        self.base = np.log10(lower)
        self.arcs, self.failures = [self.base], [np.zeros(len(lower))]
        end_total = totals[0][np.searchsorted(grams.levels[0][0], END)]
        for level in range(1, len(counts)):
            context = np.concatenate([[end_total], counts[level - 1][:-1]])
            mixed = (counts[level] + strength * lower) / (context + strength)
            self.arcs.append(np.where(counts[level] > 0, np.log10(mixed), np.nan))
            self.failures.append(np.log10(strength / (context + strength)))
            lower = np.where(grams.place >= level - 1, mixed, lower)

    def walk(self, first: int, last: int) -> float:
        """The log10 probability of the tokens from ``first`` up to ``last``."""
        longest = len(self.arcs) - 1
        arcs = [a[first:last].tolist() for a in self.arcs]
        failures = [f[first:last].tolist() for f in self.failures]
        state, total = min(1, longest), 0.0
        for i in range(last - first):
            weight = arcs[state][i]
            while weight != weight:
                total += failures[state][i]
                state -= 1
                weight = arcs[state][i]
            total += weight
            if state < longest:
                state += 1
        return total


def _score(order: int, strength: float, seen: int, distinct: int, result: pa.Schema):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows:
            return result.empty_table()
        row = block.to_pylist()[0]
        grams = BlockNgrams(row["words"], row["tokens"], np.array(row["lengths"], _I64), order)
        parts = sorted(answers.select(["level", "shard", "totals"]).to_pylist(),
                       key=lambda r: (r["level"], r["shard"]))
        totals = [np.concatenate([np.empty(0, _I64), *(unpack_numbers(r["totals"], _I64)
                                                       for r in parts if r["level"] == level)])
                  for level in range(order)]
        automaton = Automaton(grams, totals, seen, distinct, strength)
        ends = np.cumsum(grams.lengths)
        starts = ends - grams.lengths
        return pa.Table.from_arrays([
            block.column("ids").combine_chunks().flatten(),
            block.column("training").combine_chunks().flatten(),
            pa.array(grams.lengths), pa.array(np.add.reduceat(automaton.known.astype(_I64), starts)),
            pa.array(np.add.reduceat(automaton.base, starts)),
            pa.array([automaton.walk(a, b) for a, b in zip(starts.tolist(), ends.tolist())])],
            schema=result)
    return run


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 3, strength: float = 80.0) -> DataFrame:
    """Score every text with a model of the texts for which ``training`` holds.

    Returns one row per input row: the id, ``training``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens`` (all tokens
    seen), ``base_score`` (log10 probability by single tokens alone) and ``score``
    (by the automaton).  A null text counts as empty, a null ``training`` as false;
    repeated rows are each scored.  Without any training text every token is
    equally unlikely.  An empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.col(text_col).cast("string").alias("text"))
    blocks = materialize(
        rows.mapInArrow(_blocks, T.StructType()
                        .add("ids", T.ArrayType(id_type)).add("training", T.ArrayType(T.BooleanType()))
                        .add("lengths", T.ArrayType(T.LongType()))
                        .add("words", T.BinaryType()).add("tokens", T.BinaryType()))
        .withColumn("block", F.monotonically_increasing_id())
        .withColumn("size", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)),
        "lm-blocks", codec="zstd")
    shards = max(1, math.ceil((blocks.agg(F.sum("size")).first()[0] or 0) / SHARD_TOKENS))
    answers = materialize(
        blocks.select("block", "training", "lengths", "words", "tokens")
        .mapInArrow(_requests(order, shards),
                          "level int, shard int, block long, hashes binary, counts binary")
        .groupBy("level", "shard")
        .applyInArrow(_add_up, "level int, shard int, block long, totals binary, distinct long, seen long"),
        "lm-counts", codec="zstd")
    model = answers.filter("block is null and level = 0").agg(F.sum("distinct"), F.sum("seen")).first()
    distinct, seen = model[0] or 0, model[1] or 0
    schema = (T.StructType().add(id_col, id_type).add("training", T.BooleanType())
              .add("n_tokens", T.LongType()).add("n_known", T.LongType())
              .add("base_score", T.DoubleType()).add("score", T.DoubleType()))
    scored = (blocks.drop("size").groupBy("block")
              .cogroup(answers.filter("block is not null").drop("distinct", "seen").groupBy("block"))
              .applyInArrow(_score(order, strength, seen, distinct, to_arrow_schema(schema)), schema))
    return scored.withColumn("train_tokens", F.lit(seen).cast("long"))
