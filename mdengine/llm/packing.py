"""Pack tokenized documents into sequences of a fixed length, with little padding.

A sequence is first filled greedily: the longest piece that fits, again and
again.  If a gap stays, its smallest piece is swapped for the two unpacked
pieces that fill the widened gap most tightly, if they fill more of it.

Pieces are packed in groups of a bounded number, each on its own; a group
leaves at most its last few sequences part empty.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

GROUP_ROWS = 4096
"""Documents in a group, on average."""
CACHED_WORDS = 400_000


def _fit(available: int, room: int) -> int:
    """The longest available length that fits; bit ``n`` of ``available`` stands for length ``n``."""
    return (available & ((2 << room) - 1)).bit_length() - 1


def _best_two(available: int, left: dict[int, int], room: int, beat: int) -> tuple[int, int] | None:
    """Two available lengths with the largest sum up to ``room``, if it is over ``beat``."""
    best, first = None, _fit(available, room - 1) if room > 1 else 0
    while first > 0 and 2 * first > beat:
        second = _fit(available, min(first, room - first))
        if second == first and left[first] < 2:
            second = _fit(available, first - 1)
        if second > 0 and first + second > beat:
            best, beat = (first, second), first + second
            if beat == room:
                break
        first = _fit(available, first - 1)
    return best


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``, none holding more than ``capacity``."""
    places = defaultdict(list)
    for place, length in enumerate(lengths):
        places[length].append(place)
    left = {length: len(p) for length, p in places.items()}
    available = sum(1 << length for length in left)

    def take(length: int) -> None:
        nonlocal available
        left[length] -= 1
        if not left[length]:
            available &= ~(1 << length)

    def put_back(length: int) -> None:
        nonlocal available
        left[length] += 1
        available |= 1 << length

    bins = []
    while available:
        filled, room = [], capacity
        while (length := _fit(available, room)) > 0:
            take(length)
            filled.append(length)
            room -= length
        if room and available:
            smallest = min(filled)
            if pair := _best_two(available, left, room + smallest, smallest):
                filled.remove(smallest)
                for length in pair:
                    take(length)
                put_back(smallest)
                filled += pair
        bins.append([places[length].pop() for length in filled])
    return bins


class WordIds(dict):
    """The ids of words as little-endian numbers of ``width`` bytes, each word encoded once.

    For byte-level tokenizers that lower-case texts and keep letters apart from
    other signs.  A lower-case word of letters alone then goes straight to the
    vocabulary's merges, which is several times faster; anything else takes the
    tokenizer's full path."""

    SIGNS = b"!\"#$%&'()*+,-./:;=?@[\\]^_`{|}~"

    def __init__(self, vocabulary: str, width: int):
        super().__init__()
        self.width = width
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model.tokenize
        self.byte_form = cache(lambda char: ByteLevel(add_prefix_space=False, use_regex=False)
                               .pre_tokenize_str(char)[0][0])

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(self.SIGNS)
        if stem and stem != word and b"<|" not in word and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            text = word.decode()
            lower = text if "\u03a3" in text or "\u0130" in text else text.lower()
            if lower.isalpha() and lower == lower.lower() and is_normalized("NFC", lower):
                tokens = [t.id for t in self.merges("".join(map(self.byte_form, lower)))]
            else:
                tokens = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = b"".join(i.to_bytes(self.width, "little") for i in tokens)
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a whole text.  Strings that stand for special tokens keep their case."""
        data = text.encode()
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.lower()).split()))


@cache
def _word_ids(vocabulary: str, width: int) -> WordIds:
    """One cache of words for all tasks of a Python worker."""
    return WordIds(vocabulary, width)


def _pieces(vocabulary: str, width: int, capacity: int, end_id: int, groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(vocabulary, width).of
        end, copies = end_id.to_bytes(width, "little"), defaultdict(int)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, pieces = [], []
                for row, (key, text) in enumerate(zip(part.column("key").to_pylist(), part.column("text").to_pylist())):
                    ids = ids_of(text or "") + end
                    # Equal rows go to one group after the other; which is which makes no difference.
                    group, copies[key] = (key + copies[key]) % groups, copies[key] + 1
                    for piece, start in enumerate(range(0, len(ids), width * capacity)):
                        rows.append(row)
                        pieces.append((group, piece, start // width, ids[start:start + width * capacity]))
                group, piece, start, ids = zip(*pieces)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), pa.array(group, pa.int64()), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "group", "piece", "start", "ids"])
    return run


def _pack(width: int, capacity: int, result: pa.Schema):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = [np.frombuffer(v, f"<u{width}").astype("<u4") for v in table.column("ids").to_pylist()]
        lengths = list(map(len, ids))
        group, sequence, offset = table.column("group")[0].as_py(), [0] * len(lengths), [0] * len(lengths)
        for number, places in enumerate(best_two_fit(lengths, capacity)):
            at = 0
            for place in places:
                sequence[place], offset[place] = (group << 32) + number, at
                at += lengths[place]
        return pa.Table.from_arrays(
            [table.column("id"), table.column("piece"), table.column("start"), pa.array(lengths, pa.int64()),
             pa.array([v.tobytes() for v in ids], pa.binary()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], schema=result)
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack all into sequences.

    Only a document longer than ``capacity`` is cut, into pieces of ``capacity``
    tokens and one for the rest.  Returns per piece: the id, ``piece`` (from 0),
    ``start`` (the document's tokens before it), ``length``, ``ids`` (the tokens
    as little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` (its
    place there; sequences have no gaps between pieces).  A null or empty text
    is the end token alone; repeated rows are each packed; an empty table gives
    no rows.  For the tokenizers that fit, see :class:`WordIds`.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    vocabulary = docs.sparkSession.sparkContext.broadcast(text)
    # Two bytes hold a token on its way to its sequence if no id is larger.
    width = 2 if max(end_id, *Tokenizer.from_str(text).get_vocab().values()) < 1 << 16 else 4
    id_type = docs.schema[id_col].dataType
    groups = max(1, math.ceil(docs.count() / GROUP_ROWS))
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.length(text_col)), 8)
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).cast("string").alias("text"))
    pieces = rows.mapInArrow(
        lambda batches: _pieces(vocabulary.value, width, capacity, end_id, groups)(batches),
        T.StructType().add("id", id_type).add("group", "long").add("piece", "integer").add("start", "long")
        .add("ids", "binary"))
    schema = (T.StructType().add(id_col, id_type).add("piece", "integer").add("start", "long").add("length", "long")
              .add("ids", "binary").add("sequence_id", "long").add("offset", "long"))
    return pieces.groupBy("group").applyInArrow(_pack(width, capacity, to_arrow_schema(schema)), schema)
