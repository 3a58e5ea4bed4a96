"""Find fuzzy passages that documents share, by chaining and aligning seeds.

Every document is thinned out to seeds: runs of five words whose hash is the
smallest within a window, so that any two documents that share a stretch
longer than the window share a seed.  Each seed is joined to the first
document that has it, never to every other one.  That document may hold only a
few of the words, such as a common phrase, so runs of 32 words are seeds too, and
pairs of short seeds that follow each other, which survive edits between the two:
they lead to a document that shares most of the passage.  Per pair of documents, seeds
that follow in the same order are chained; a gap costs in proportion to its
length, and a Fenwick tree finds the best chain to continue.  Chains are then
aligned word by word, and count if four fifths of their words match; others are
cut at their widest gap, and each part is aligned by itself.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .words import mix, word_hashes

SEED_WORDS = 5
LONG_SEED_WORDS = 32
"""A power of two; with the window it stays below the shortest passage."""
WINDOW = 16
GAP_COST = 0.05
"""Cost of a skipped word on either side, in matched words: a gap of 50 on both outweighs a seed."""
LONGEST_GAP = 50
"""Chains are cut where more words than this lie between two seeds."""
SHORTEST = WINDOW + SEED_WORDS
"""Shorter matches can be chance."""
GROUP_ROWS = 20_000

_U64 = np.uint64
_SKIPS = sorted(((i, j) for i in range(4) for j in range(4) if i or j), key=lambda s: (max(s), -min(s)))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text as 32-bit hashes side by side."""
    for batch in batches:
        words, counts = word_hashes(batch.column("text"))
        words, ends = (words >> _U64(32)).astype(np.uint32), np.cumsum(counts).tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([words[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())],
            names=["id", "words"])


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest value of every ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def _thin_out(grams: np.ndarray) -> np.ndarray:
    """Where the hash is the smallest of a window."""
    size = min(WINDOW, len(grams))
    edge = np.zeros(size - 1, _U64)
    lowest = _sliding(grams, size, np.minimum)
    return np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), size, np.maximum) == grams)


def find_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of a text, every place where one begins, and for pairs how far on the second one is.

    A pair is made of a short seed and the next one or the next but one, so that it
    is found again if an edit between them adds or removes a seed.

    Of places less than ``SHORTEST`` words apart, as in a run of one repeated word,
    some are left out; aligning covers what lies between the others."""
    count = len(words) - SEED_WORDS + 1
    if count < 1:
        return np.empty(0, _U64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = np.zeros(count, _U64)
    for i in range(SEED_WORDS):
        grams = grams * _U64(0xD6E8FEB86659FD93) + words[i:i + count]
    grams = mix(grams)
    places = _thin_out(grams)
    short, near = grams[places], places
    seeds, spans = short, np.zeros(len(places), np.int64)
    for step in (1, 2):
        seeds = np.concatenate([seeds, mix(short[:-step] * _U64(0xD6E8FEB86659FD93) + short[step:])])
        spans = np.concatenate([spans, near[step:] - near[:-step]])
        places = np.concatenate([places, near[:-step]])
    if len(words) >= LONG_SEED_WORDS:
        grams, size = words.astype(_U64), 1
        while size < LONG_SEED_WORDS:
            grams = mix(grams[:-size] * _U64(0xD6E8FEB86659FD93) + grams[size:])
            size *= 2
        far = _thin_out(grams)
        seeds, places = np.concatenate([seeds, grams[far]]), np.concatenate([places, far])
        spans = np.concatenate([spans, np.zeros(len(far), np.int64)])
    order = np.lexsort((places, seeds))
    seeds, places, spans = seeds[order], places[order], spans[order]
    begins = np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (np.diff(places) >= SHORTEST)])
    part = (places - places[begins][np.cumsum(begins) - 1]) // SHORTEST
    kept = begins | np.concatenate([[True], part[1:] != part[:-1]])
    return seeds[kept], places[kept], spans[kept]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_seeds(np.frombuffer(w, np.uint32)) for w in batch.column("words").to_pylist()]
        rows = np.repeat(batch.column("row").to_numpy(), [len(f[0]) for f in found])
        seeds, places, spans = (np.concatenate([np.empty(0, kind), *(f[i] for f in found)])
                                for i, kind in enumerate((_U64, np.int64, np.int64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seeds.view(np.int64)), pa.array(rows), pa.array(places.astype(np.int32)),
             pa.array(spans.astype(np.int32))], names=["seed", "row", "at", "span"])


def chain_seeds(at: list[int], other_at: list[int]) -> list[list[int]]:
    """Chains of seeds that follow each other in both texts, best first, as positions in the lists.

    ``at`` ascends; where it is equal, ``other_at`` descends, so that no chain holds
    two seeds of one place.  A Fenwick tree over the other text's places holds the best
    score of a chain that ends there, with the gap cost up to its end added
    back, so that the best chain to continue is a maximum over a prefix."""
    places = {p: i + 1 for i, p in enumerate(sorted(set(other_at)))}
    tree = [(-math.inf, -1)] * (len(places) + 1)
    scores, before = [], []
    for i, (a, b) in enumerate(zip(at, other_at)):
        best, node = (-math.inf, -1), places[b] - 1
        while node:
            best = max(best, tree[node])
            node &= node - 1
        carried = best[0] - GAP_COST * (a + b)
        scores.append(SEED_WORDS + max(0.0, carried))
        before.append(best[1] if carried > 0 else -1)
        entry, node = (scores[-1] + GAP_COST * (a + b), i), places[b]
        while node < len(tree):
            tree[node] = max(tree[node], entry)
            node += node & -node
    chains, used = [], set()
    for i in sorted(range(len(at)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            if chain and max(at[chain[-1]] - at[i], other_at[chain[-1]] - other_at[i]) > LONGEST_GAP:
                chains.append(chain[::-1])
                chain = []
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chains(table: pa.Table) -> pa.Table:
    """Chain the seeds of each pair of rows."""
    row, other, at, other_at, span, other_span = (
        table.column(n).to_numpy() for n in ("row", "other", "at", "other_at", "span", "other_span"))
    pair = span > 0
    row, other, at, other_at = (np.concatenate([x, x[pair] + more]) for x, more in (
        (row, 0), (other, 0), (at, span[pair]), (other_at, other_span[pair])))
    order = np.lexsort((-other_at, at, other, row))
    row, other, at, other_at = (x[order] for x in (row, other, at, other_at))
    new = np.concatenate([[True], np.any([x[1:] != x[:-1] for x in (row, other, at, other_at)], axis=0)])
    row, other, at, other_at = (x[new] for x in (row, other, at, other_at))
    cuts = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (other[1:] != other[:-1]), [True]]))
    found = []
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        for chain in chain_seeds(at[a:b].tolist(), other_at[a:b].tolist()) if b - a > 1 else [[0]]:
            places = a + np.array(chain)
            found.append((row[a], other[a], at[places].tolist(), other_at[places].tolist()))
    kinds = {"row": pa.int64(), "other": pa.int64(), "at": pa.list_(pa.int32()), "other_at": pa.list_(pa.int32())}
    return pa.table({n: pa.array([f[i] for f in found], kind) for i, (n, kind) in enumerate(kinds.items())})


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words that an alignment of two texts matches: the length of their longest
    common subsequence, computed on the bits of one large number."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    places = defaultdict(int)
    for i, word in enumerate(a.tolist()):
        places[word] |= 1 << i
    full = (1 << len(a)) - 1
    free = full
    for word in b.tolist():
        if hit := free & places.get(word, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


def _run(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts begin with in common, looking no further than twice as far."""
    size, done, step = min(len(a), len(b)), 0, 64
    while done < size:
        end = min(done + step, size)
        apart = np.flatnonzero(a[done:end] != b[done:end])
        if len(apart):
            return done + int(apart[0])
        done, step = end, 2 * step
    return size


def _reach(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far two texts go on alike, over edits of up to three words that four times as many equal ones follow.

    Returns the words passed in each text, and how many of them match."""
    i = j = matched = _run(a, b)
    while True:
        for skip, other_skip in _SKIPS:
            x, y = a[i + skip:], b[j + other_skip:]
            if len(x) and len(y) and x[0] == y[0]:
                run = _run(x, y)
                if run >= max(SEED_WORDS, 4 * max(skip, other_skip)):
                    i, j, matched = i + skip + run, j + other_skip + run, matched + run
                    break
        else:
            return i, j, matched


def align_chain(a: np.ndarray, b: np.ndarray, at: list[int], other_at: list[int],
                least_match: float) -> list[tuple[int, int, int, int, float]]:
    """The stretches along a chain of seeds that match well enough: start and end in both texts, and the match.

    A chain that falls short as a whole is cut at its widest gap, of several the one
    nearest to the middle, until each part matches or is too short."""
    found, parts = [], [(0, len(at))]
    gaps = np.maximum(np.diff(at), np.diff(other_at))
    # Seeds match by themselves, so only what lies between two neighbours needs an alignment.
    steps = [common_words(a[i:j], b[k:l]) for i, j, k, l in zip(at, at[1:], other_at, other_at[1:])]
    matched = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
    while parts:
        first, last = parts.pop()
        a0, a1, b0, b1 = at[first], at[last - 1] + SEED_WORDS, other_at[first], other_at[last - 1] + SEED_WORDS
        left, right = _reach(a[:a0][::-1], b[:b0][::-1]), _reach(a[a1:], b[b1:])
        a0, b0, a1, b1 = a0 - left[0], b0 - left[1], a1 + right[0], b1 + right[1]
        if a1 - a0 < SHORTEST:
            continue
        words = left[2] + int(matched[last - 1] - matched[first]) + SEED_WORDS + right[2]
        match = words / max(a1 - a0, b1 - b0)
        if match >= least_match:
            found.append((a0, a1, b0, b1, match))
        elif last - first > 1:
            inside = gaps[first:last - 1]
            widest = np.flatnonzero(inside == inside.max())
            cut = first + 1 + int(widest[np.abs(2 * widest - len(inside) + 1).argmin()])
            parts += [(first, cut), (cut, last)]
    return found


def _align(least_words: int, least_match: float):
    def run(table: pa.Table) -> pa.Table:
        sides = defaultdict(dict)
        for part in table.to_pylist():
            sides[part["chain"]][part["side"]] = part
        pieces = defaultdict(list)
        for pair in sides.values():
            mine, theirs = pair[0], pair[1]
            a, b = (np.frombuffer(p["words"], np.uint32) for p in (mine, theirs))
            at, other_at = ([place - p["first"] for place in p["at"]] for p in (mine, theirs))
            for a0, a1, b0, b1, match in align_chain(a, b, at, other_at, least_match):
                pieces[mine["row"]].append((mine["first"] + a0, mine["first"] + a1, theirs["first"] + b0,
                                            theirs["first"] + b1, match, mine["id"], theirs["id"]))
        found = []
        for own in pieces.values():
            # Pieces that touch make up one passage, whichever documents they were first seen in.
            own.sort(key=lambda p: (p[0], -p[1], *p[2:4]))
            passage, start, end, reached = [], 0, -1, defaultdict(int)
            for piece in [*own, None]:
                if piece is None or piece[0] > end:
                    if end - start >= least_words:
                        found += [(start, end, *p) for p in passage]
                    if piece is None:
                        break
                    passage, start, end = [], piece[0], piece[1]
                if piece[1] > reached[piece[-1]]:  # else it lies within another piece from the same document
                    passage.append(piece)
                    reached[piece[-1]] = piece[1]
                end = max(end, piece[1])
        names = ("passage_start", "passage_end", "start", "end", "other_start", "other_end", "match", "id", "other_id")
        kinds = [pa.int64()] * 6 + [pa.float64()] + [table.schema.field("id").type] * 2
        return pa.table({n: pa.array([f[i] for f in found], kind) for i, (n, kind) in enumerate(zip(names, kinds))})
    return run


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                    least_match: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that occur in an earlier document too.

    Returns one row per stretch and the document it was first seen in: ``id``,
    ``passage_start`` and ``passage_end`` (words of the whole passage, end
    exclusive), ``start`` and ``end`` of the stretch, ``other_id``, ``other_start``,
    ``other_end``, and ``match``, the share of words that align.  A passage is made
    of one stretch or several that touch.  Every copy but the first is listed,
    however many there are.  Null, empty and short texts share nothing; rows
    that repeat an id are documents of their own; an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = materialize(rows.mapInArrow(_encode, T.StructType().add("id", id_type).add("words", T.BinaryType()))
                        .withColumn("row", F.monotonically_increasing_id()), "passage-texts", codec="zstd")
    seeds = texts.select("row", "words").mapInArrow(_seeds, "seed long, row long, at int, span int")
    shared = materialize(
        seeds.groupBy("seed").agg(F.min(F.struct("row", "at", "span")).alias("first"), F.max("row").alias("last"))
        .filter("last > first.row").select(
            "seed", *[F.col(f"first.{old}").alias(new) for old, new in
                      (("row", "other"), ("at", "other_at"), ("span", "other_span"))]), "passage-seeds")
    pairs = materialize(seeds.join(shared, "seed").filter("row != other").drop("seed"), "passage-pairs")

    def grouped(df: DataFrame, count: int) -> DataFrame:
        groups = max(1, math.ceil(count / GROUP_ROWS))
        return df.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))

    chains = materialize(
        grouped(pairs, pairs.count()).groupBy("group").applyInArrow(
            _chains, "row long, other long, at array<int>, other_at array<int>")
        .withColumn("chain", F.monotonically_increasing_id()), "passage-chains")
    side = lambda number, row, at: F.struct(F.lit(number).alias("side"), F.col(row).alias("text"), F.col(at).alias("at"))
    parts = (grouped(chains, 2 * chains.count())
             .select("group", "chain", "row", F.inline(F.array(side(0, "row", "at"), side(1, "other", "other_at")))))
    margin = max(least_words, SHORTEST)
    first = F.greatest(F.get("at", F.lit(0)) - margin, F.lit(0))
    end = F.element_at("at", -1) + SEED_WORDS + margin
    cut = F.substring("words", 4 * first + 1, 4 * (end - first))
    parts = parts.join(texts.withColumnRenamed("row", "text"), "text").select(
        "group", "chain", "row", "side", "id", "at", first.alias("first"), cut.alias("words"))
    schema = T.StructType()
    for name in ("passage_start", "passage_end", "start", "end", "other_start", "other_end"):
        schema.add(name, T.LongType())
    schema.add("match", T.DoubleType()).add("id", id_type).add("other_id", id_type)
    return parts.groupBy("group").applyInArrow(_align(least_words, least_match), schema)
