"""Count the beginnings that conversations share, as the nodes of a trie.

Conversations that branch off from others are given as such: the first turns
of one conversation, followed by the rest of another.  They are never written
out.  Every run of turns has a fingerprint that can be joined to another's: its
length, two hash sums in which each turn is weighted by its place, and its
size.  The fingerprint of a branched conversation's beginning follows from
that of the borrowed head and that of its own turns.

Beginnings with equal fingerprints form a node.  A turn is referred to by its
hashes, and turns with equal hashes are compared by their stored texts; within
a node, all last turns must be the same.  So two beginnings are taken for equal
only if they are.

Numbering and adding up the turns of a conversation is spread over tasks, so
one conversation may hold any share of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, materialize_counted

_BASES = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)]
_INVERSES = [np.uint64(pow(int(b), -1, 1 << 64)) for b in _BASES]
_IDS_AT_ONCE = 50_000
_U64 = np.uint64

STATE = ["place", "hash0", "hash1", "size"]
"""The fingerprint of a run of turns: its length, two hash sums and its bytes of text."""
TURN = ["turn0", "turn1", "bytes"]
"""What is kept of a turn: the two hashes that refer to it, and its bytes of text."""
BEGINNING = [*TURN, "length", "total", *STATE, "above0", "above1"]
"""What is known of a conversation's first turns: the last turn, the length and bytes of the whole
conversation, the fingerprint, and the hash sums without the last turn."""


def _power(base: np.uint64, exponent: np.ndarray) -> np.ndarray:
    """``base`` to each exponent, modulo 2 ** 64."""
    exponent, result, square = exponent.astype(_U64), np.ones(len(exponent), _U64), np.full(1, base)
    while exponent.any():
        result = np.where(exponent & _U64(1), result * square, result)
        exponent, square = exponent >> _U64(1), square * square
    return result


def _unsigned(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(_U64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _result(batch: pa.RecordBatch, new: dict[str, pa.Array], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names=names)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sorted turns of each conversation within a task, and sum up their fingerprints so far."""
    last, place, sums, size, opening = None, 0, [_U64(0), _U64(0)], 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv").dictionary_encode()
        codes = ids.indices.to_numpy()
        begins = np.concatenate([[ids.dictionary[codes[0]].as_py() != last or last is None], codes[1:] != codes[:-1]])
        starts = np.flatnonzero(begins)
        group = np.cumsum(begins)
        first = np.concatenate([[0], starts])[group]
        places = np.arange(batch.num_rows) - first + 1 + np.where(group == 0, place, 0)

        def running(values: np.ndarray, carried) -> np.ndarray:
            total = np.cumsum(values)
            before = np.concatenate([np.zeros(1, values.dtype), total])[first]
            return total - before + np.where(group == 0, carried, values.dtype.type(0)).astype(values.dtype)
        found = [running(_unsigned(batch, f"turn{i}") * _power(_BASES[i], places), sums[i]) for i in (0, 1)]
        sizes = running(batch.column("bytes").to_numpy(), size)
        opens = (group == 0) & opening if last is not None else group == 1
        opening = bool(opens[-1])
        last, place, sums, size = ids.dictionary[codes[-1]].as_py(), int(places[-1]), [f[-1] for f in found], sizes[-1]
        yield _result(batch, _as_columns((places, *found, sizes)) | {"opens": pa.array(opens)}, ["conv", *TURN, *STATE, "opens"])


def _joined(heads: tuple, tails: tuple) -> tuple:
    """The fingerprints of runs of turns, each followed by another run."""
    return (heads[0] + tails[0], *[heads[i] + _power(_BASES[i - 1], heads[0]) * tails[i] for i in (1, 2)],
            heads[3] + tails[3])


def _rest(whole: tuple, head: tuple) -> tuple:
    """The fingerprints of what follows ``head`` in ``whole``."""
    return (whole[0] - head[0], *[(whole[i] - head[i]) * _power(_INVERSES[i - 1], head[0]) for i in (1, 2)],
            whole[3] - head[3])


def _fingerprint(batch: pa.RecordBatch, prefix: str = "") -> tuple:
    number = lambda name: batch.column(prefix + name).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return number("place"), _unsigned(batch, f"{prefix}hash0"), _unsigned(batch, f"{prefix}hash1"), number("size")


def _as_columns(fingerprint: tuple) -> dict[str, pa.Array]:
    place, hash0, hash1, size = fingerprint
    return {"place": pa.array(place), "hash0": _signed(hash0), "hash1": _signed(hash1), "size": pa.array(size)}


def _schema(turns: DataFrame, names: list[str]) -> str:
    return f"conv {turns.schema['conv'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names)


def _number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's ``place`` in its conversation, and the fingerprint up to and with it.

    Tasks hold ranges of the sorted turns.  Where a conversation goes on in the next
    task, what came before is added from one row per task."""
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    summed = materialize(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", *TURN)
        .mapInArrow(_add_up, _schema(turns, TURN + STATE) + ", opens boolean")
        .withColumns({"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "trie-turns")
    ends = summed.groupBy("task").agg(
        F.max_by(F.struct("conv", *STATE, "opens"), "row").alias("last"),
        F.min_by("conv", "row").alias("first"))
    before, carried = {}, None
    for row in sorted(ends.collect(), key=lambda r: r.task):
        end = tuple(np.array([row.last[n]], np.int64).view(t) for n, t in
                    zip(STATE, (np.int64, _U64, _U64, np.int64)))
        if carried and carried[0] == row.first:
            before[row.task] = carried[1]
            if row.last.opens:
                end = _joined(carried[1], end)
        carried = row.last.conv, end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (np.zeros(1, np.int64), np.zeros(1, _U64), np.zeros(1, _U64), np.zeros(1, np.int64))
        for batch in batches:
            tasks, index = np.unique(batch.column("task").to_numpy(), return_inverse=True)
            index = np.where(batch.column("opens").to_numpy(zero_copy_only=False), index, len(tasks))
            heads = [before.get(t, nothing) for t in tasks.tolist()] + [nothing]
            head = tuple(np.concatenate(values)[index] for values in zip(*heads))
            yield _result(batch, _as_columns(_joined(head, _fingerprint(batch))), ["conv", *TURN, *STATE])
    return summed.mapInArrow(run, _schema(turns, TURN + STATE))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the borrowed head before a conversation's own turns; rows of the head itself stay as they are."""
    for batch in batches:
        here, own = _fingerprint(batch), batch.column("own").to_numpy(zero_copy_only=False)
        moved = _joined(_fingerprint(batch, "head_"), _rest(here, _fingerprint(batch, "skip_")))
        now = tuple(np.where(own, m, h) for m, h in zip(moved, here))
        above = tuple(h - _unsigned(batch, f"turn{i}") * _power(_BASES[i], now[0]) for i, h in enumerate(now[1:3]))
        yield _result(batch, _as_columns(now) | {"above0": _signed(above[0]), "above1": _signed(above[1])}, ["conv", *BEGINNING])


def _beginnings(turns: DataFrame, branches: DataFrame | None) -> DataFrame:
    """One row per conversation and depth: the fingerprint of its first turns, and what the whole comes to."""
    if branches is None:
        branches = turns.select("conv", F.col("conv").alias("base"), F.lit(0).alias("head")).limit(0)
    at = lambda when, name: F.max(F.when(when, F.col(name)))
    with_head = turns.join(branches, "conv", "left").withColumn("head", F.coalesce("head", F.lit(0)))
    own = with_head.groupBy("conv").agg(
        F.first("base").alias("base"), F.first("head").alias("head"), F.max("place").alias("places"), F.max("size").alias("sizes"),
        *[at(F.col("place") == F.col("head"), n).alias(f"skip_{n}") for n in STATE])
    own = materialize(own, "trie-conversations")
    source = turns.withColumnRenamed("conv", "base")
    borrowed = materialize(own.select("conv", "base", "head").join(source, "base").filter("place <= head")
                           .drop("base", "head"), "trie-heads")
    heads = borrowed.groupBy("conv").agg(*[F.max_by(n, "place").alias(f"head_{n}") for n in STATE])
    whole = own.join(heads, "conv", "left").select(
        "conv", *[F.coalesce(f"{p}_{n}", F.lit(0)).alias(f"{p}_{n}") for p in ("head", "skip") for n in STATE],
        F.greatest(F.col("places") - F.col("head"), F.lit(0)).alias("more"), "sizes")
    whole = materialize(whole.withColumns({
        "length": F.col("head_place") + F.col("more"),
        "total": F.col("head_size") + F.when(F.col("more") > 0, F.col("sizes") - F.col("skip_size")).otherwise(0),
    }).drop("more", "sizes"), "trie-wholes")
    rows = (borrowed.withColumn("own", F.lit(False))
            .unionByName(with_head.filter("place > head").drop("base", "head").withColumn("own", F.lit(True))))
    found = rows.join(whole, "conv").mapInArrow(_follow, _schema(turns, BEGINNING))
    return found.unionByName(whole.select(
        "conv", "length", "total", *[F.lit(0).cast("long").alias(n) for n in BEGINNING if n not in ("length", "total")]))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write sorted ids of the same node side by side, a bounded number per row."""
    for batch in batches:
        hash0, hash1 = batch.column("hash0").to_numpy(), batch.column("hash1").to_numpy()
        new = np.concatenate([[True], (hash0[1:] != hash0[:-1]) | (hash1[1:] != hash1[:-1])])
        starts = np.flatnonzero(new | (np.arange(len(new)) % _IDS_AT_ONCE == 0))
        ids = batch.column("conv").cast(pa.string()).to_pylist()
        yield pa.RecordBatch.from_pydict({
            "hash0": pa.array(hash0[starts]), "hash1": pa.array(hash1[starts]), "first": batch.column("conv").take(pa.array(starts)),
            "ids": pa.array([",".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])])})


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, fed to it piece by piece."""
    node, digest = None, None
    for batch in batches:
        done = []
        for hash0, hash1, ids in zip(*(batch.column(n).to_pylist() for n in ("hash0", "hash1", "ids"))):
            if node == (hash0, hash1):
                digest.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (hash0, hash1), hashlib.sha256(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("hash0", "hash1", "ends_sha256"), r)) for r in rows], pa.schema(
        [("hash0", pa.int64()), ("hash1", pa.int64()), ("ends_sha256", pa.string())]))


def _ends(rows: DataFrame) -> DataFrame:
    """Per node, a digest of the ids of all conversations that end there.

    A node may end any number of conversations: many tasks sort and join their ids,
    and one reads the few long rows that come of it, one at a time."""
    order = ["hash0", "hash1", "conv"]
    conv_type = rows.schema["conv"].dataType.simpleString()
    joined = (rows.filter("place = length").select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_join_ids, f"hash0 long, hash1 long, first {conv_type}, ids string"))
    return (joined.repartition("hash0", "hash1").sortWithinPartitions("hash0", "hash1", "first").select("hash0", "hash1", "ids")
            .mapInArrow(_digest, "hash0 long, hash1 long, ends_sha256 string"))


def _refer(turns: DataFrame, seed: int) -> DataFrame:
    """Add the two hashes that refer to each turn."""
    return turns.withColumns({f"turn{i}": F.xxhash64(F.lit(2 * seed + i), "role", "text") for i in (0, 1)})


def _mistaken(turns: DataFrame) -> bool:
    """Whether turns with equal references differ.  Only turns that occur more than once are compared."""
    content = F.concat_ws(":", F.length("role").cast("string"), "role", "text")
    again = turns.groupBy("turn0", "turn1").count().filter("count > 1").drop("count")
    return not (turns.join(again, ["turn0", "turn1"], "left_semi").groupBy("turn0", "turn1")
                .agg(F.min(content).alias("a"), F.max(content).alias("b")).filter("a != b").isEmpty())


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """The trie of all conversations' beginnings, one row per node.

    ``turns`` has the id, ``turn``, ``role`` and ``text``.  They are ordered by ``turn``,
    nulls first, and equal ones by role and text; a null role or text is empty.  Repeated
    rows are turns of their own, and turns without an id belong to no conversation.

    ``branches`` (id, ``base_id``, ``head``; one row per id at most) makes a conversation
    start with the first ``head`` turns of ``base_id`` (all if it has fewer, none if it is
    missing), followed by what its own turns have after the first ``head``.

    A node stands for a distinct sequence of first turns, the root for the empty one.
    Returns the id (the smallest among the conversations that start so), ``depth``,
    ``parent_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children at or below this one), ``saved_bytes`` (bytes of text that need not be
    read again if every node at or below this one is read once) and ``ends_sha256``, a digest
    of the ids of the conversations that end here, ascending and joined by commas.  An empty
    table has no nodes.  Should unequal turns or beginnings ever get equal hashes, all are
    hashed anew.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), "turn", blank("role"), blank("text"))
    if branches is not None:
        branches = branches.select(F.col(id_col).alias("conv"), F.col("base_id").alias("base"), F.col("head").cast("long").alias("head"))
    same = lambda name: F.min(name) != F.max(name)
    for seed in count():
        referred = _refer(turns, seed)
        if _mistaken(referred):
            continue
        numbered = _number_turns(referred.withColumn("bytes", F.octet_length("text").cast("long")))
        rows = materialize(_beginnings(numbered, branches), "trie-beginnings")
        nodes, seen = materialize_counted(rows.groupBy("hash0", "hash1").agg(
            F.min("conv").alias("conv"), F.max("place").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
            (F.count_if(F.col("place") == F.col("length")) == F.count(F.lit(1))).alias("leaf"),
            F.max(F.col("size") - F.col("bytes")).alias("before"), F.sum(F.col("total") - F.col("size") + F.col("bytes")).alias("below"),
            F.max("above0").alias("above0"), F.max("above1").alias("above1"),
            (same("place") | same("turn0") | same("turn1")).alias("mixed")), "trie-nodes",
            {"mixed": F.count_if(F.col("mixed"))})
        if not seen["mixed"]:
            break
    # The nodes named after a conversation are its deepest ones: its first node of its own and all below.
    chains = nodes.groupBy("conv").agg(
        F.min("depth").alias("top"), F.min("before").alias("top_before"), F.max("leaf").alias("leaf"),
        F.min_by("above0", "depth").alias("hash0"), F.min_by("above1", "depth").alias("hash1"))
    chains = materialize(chains, "trie-chains")
    parents = chains.filter("top > 0").join(nodes.select("hash0", "hash1", F.col("conv").alias("parent")), ["hash0", "hash1"])
    depth, top = F.col("place"), F.col("top")
    distinct = F.col("total") - F.when(top > depth, F.col("top_before")).otherwise(F.col("size") - F.col("bytes"))
    below = rows.join(chains.drop("hash0", "hash1"), "conv").groupBy("hash0", "hash1").agg(
        F.count_if((top <= depth + 1) & (F.col("length") > depth)).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum(distinct).alias("distinct"))
    found = (nodes.drop("leaf").join(below, ["hash0", "hash1"]).join(_ends(rows), ["hash0", "hash1"], "left")
             .join(parents.select("conv", F.col("top").alias("depth"), "parent"), ["conv", "depth"], "left"))
    return found.select(
        F.col("conv").alias(id_col), F.col("depth"),
        F.when(F.col("depth") > 0, F.coalesce("parent", "conv")).alias("parent_id"),
        "n_convs", "n_children", "n_leaves", (F.col("below") - F.col("distinct")).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
