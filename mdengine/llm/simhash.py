"""Find near-duplicate documents by the Hamming distance of SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the hashes of a
text's word shingles.  Two fingerprints within the radius agree in full on
some of the bands their bits are split into, so only those that share such a
key are compared.

The comparison is bit-sliced: 64 fingerprints stand side by side in one
machine word per bit position.  Adding up where they differ from another one
takes a few carry-save steps on such words, and a block of 64 is given up as
soon as all its distances exceed the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ..operators.graph import components
from ..session import materialize

BITS = 64
SEED = 42
TILE_ROWS = 4096
"""A key shared by more fingerprints is compared in parts of about this many."""

_U64 = np.uint64
_ALL = ~_U64(0)
_BYTE_BASE = np.arange(8) * 256
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text; 0 without a word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    count = max(1, len(words) - shingle + 1)
    starts = [0, *ends[:count - 1].tolist()]
    stops = (ends[-count:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], _U64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_BASE).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((2 * (seen @ _BYTE_BITS) > count).ravel(), bitorder="little"), "little")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t or "", shingle) for t in batch.column("_text").to_pylist()], _U64)
            kept = batch.select([n for n in batch.schema.names if n != "_text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(values.view(np.int64))],
                                             names=[*kept.schema.names, "fingerprint"])
    return run


def add_fingerprints(docs: DataFrame, shingle: int, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a signed number) to every row, in place of
    a column of that name.  A text of fewer words is one shingle; null, empty or
    blank ones get 0."""
    rows = docs.drop("fingerprint", "_text")
    return rows.withColumn("_text", F.col(text_col).cast("string")).mapInArrow(
        _fingerprints(shingle), T.StructType([*rows.schema.fields, T.StructField("fingerprint", T.LongType())]))


def _within(planes: np.ndarray, wanted: np.ndarray, blocks: np.ndarray, radius: int) -> np.ndarray:
    """For each pair of a wanted fingerprint and a block of 64, the lanes within the radius.

    ``planes[b]`` has bit ``b`` of every fingerprint, 64 to a word."""
    width = (radius + 1).bit_length()
    found = np.zeros(len(wanted), _U64)
    alive = np.arange(len(wanted))
    counters = np.zeros((width, len(wanted)), _U64)
    full = np.zeros(len(wanted), _U64)
    for bit in range(BITS):
        # All ones where the wanted bit is set, so the exclusive or marks the lanes that differ.
        carry = planes[bit][blocks] ^ (_U64(0) - ((wanted >> _U64(bit)) & _U64(1)))
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        full |= carry
        if bit % 8 == 7:
            over = full | _exceeds(counters, radius)
            going = over != _ALL
            if bit == BITS - 1:
                found[alive] = ~over
            elif not going.all():
                alive, wanted, blocks = alive[going], wanted[going], blocks[going]
                counters, full = np.ascontiguousarray(counters[:, going]), full[going]
                if not len(alive):
                    break
    return found


def _exceeds(counters: np.ndarray, radius: int) -> np.ndarray:
    """The lanes whose bit-sliced count is above ``radius``."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], _ALL)
    for place in reversed(range(len(counters))):
        if radius >> place & 1:
            equal &= counters[place]
        else:
            above |= equal & counters[place]
            equal &= ~counters[place]
    return above


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions, and all with the same label, the smallest label among them."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        high, low = np.maximum(left, right)[apart], np.minimum(left, right)[apart]
        np.minimum.at(labels, high, low)
        while (next_labels := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = next_labels


def link_within_keys(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal key (equal keys stand together).

    Each linked fingerprint is joined to one other of its cluster, not to all."""
    size = len(values)
    padded = np.zeros(-(-size // 64) * 64, _U64)
    padded[:size] = values
    planes = np.stack([np.packbits(((padded >> _U64(b)) & _U64(1)).astype(np.uint8), bitorder="little").view(_U64)
                       for b in range(BITS)])
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    begin = np.repeat(first, np.diff(np.append(first, size)))
    labels = np.arange(size)
    # Each fingerprint meets those of its key that stand before it, one block of 64 at a time.
    back = 0
    members = np.flatnonzero(begin < np.arange(size))
    while len(members):
        for part in np.array_split(members, -(-len(members) // 65536)):
            blocks = (part >> 6) - back
            lanes = _within(planes, values[part], blocks, radius)
            hit = np.flatnonzero(lanes)
            if len(hit):
                bits = np.unpackbits(lanes[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                row, lane = np.nonzero(bits)
                own, other = part[hit[row]], (blocks[hit[row]] << 6) + lane
                valid = (other >= begin[own]) & (other < own)
                _merge(labels, own[valid], other[valid])
        back += 1
        members = members[(members >> 6) - back >= begin[members] >> 6]
    linked = np.flatnonzero(labels != np.arange(size))
    return values[linked], values[labels[linked]]


def _links(radius: int):
    def run(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        values = table.column("fingerprint").to_numpy().view(_U64)
        order = np.argsort(keys, kind="stable")
        a, b = link_within_keys(keys[order], values[order], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})
    return run


def band_keys(value: Column, radius: int, spare: int) -> list[Column]:
    """Keys of which two values within ``radius`` share at least one.

    The bits are split into ``radius + spare`` bands; at most ``radius`` of them
    differ, so some choice of ``spare`` bands is equal.  More spare bands mean
    more keys, each shared by fewer fingerprints."""
    edges = [BITS * i // (radius + spare) for i in range(radius + spare + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [sum(c) - (1 << 64) if sum(c) >> 63 else sum(c) for c in combinations(masks, spare)]
    return [F.xxhash64(value.bitwiseAND(F.lit(mask).cast("long")), F.lit(i)) for i, mask in enumerate(signed)]


def link_fingerprints(values: DataFrame, radius: int, spare: int = 2) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values within ``radius``, directly or in steps.

    Keys are dealt into groups of many keys each.  A key that more than
    ``TILE_ROWS`` values share is cut into tiles, and every two tiles meet in a
    group of their own, so no group outgrows a task."""
    keyed = materialize(values.select("fingerprint", F.explode(F.array(*band_keys(
        F.col("fingerprint"), radius, spare))).alias("key")), "simhash-keys")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    shared = materialize(shared, "simhash-shared")
    total = shared.agg(F.sum("rows")).first()[0] or 0
    groups = max(1, math.ceil(total / (4 * TILE_ROWS)))
    rows = keyed.join(shared, "key")
    tiles = F.ceil(F.col("rows") / TILE_ROWS).cast("int")
    tile = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("tiles")).cast("int")
    meeting = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.xxhash64(
        "key", F.least(other, F.col("tile")), F.greatest(other, F.col("tile"))))
    rows = (rows.withColumn("tiles", tiles).withColumn("tile", tile)
            .select("fingerprint", "tiles", F.explode(meeting).alias("key"))
            .withColumn("group", F.when(F.col("tiles") == 1, F.pmod("key", F.lit(groups))).otherwise(F.col("key"))))
    return rows.select("group", "key", "fingerprint").groupBy("group").applyInArrow(
        _links(radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: the id, ``fingerprint`` and ``component_id``,
    the smallest id of its group (its own if nothing is near).  Documents with
    the same fingerprint are always together, those without a word included.
    Null ids stay null and never name a group; a group without any id has none.
    An empty table gives no rows.
    """
    prints = materialize(add_fingerprints(docs.select(F.col(id_col), F.col(text_col).alias("_whole")), shingle,
                                          "_whole").drop("_whole"), "simhash")
    values = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")), "simhash-values")
    links = materialize(link_fingerprints(values, radius), "simhash-links")
    groups = components(links)
    named = (values.join(groups, values["fingerprint"] == groups["node"], "left")
             .withColumn("_group", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = materialize(named.select("fingerprint", "_group").join(smallest, "_group").drop("_group"),
                        "simhash-groups")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
