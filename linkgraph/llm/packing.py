"""Packing tokenized documents into training sequences of a fixed length.

Each task encodes its documents and packs their pieces as they come, by
bounded-space best fit: a fixed number of sequences is open, a bitset keyed by
free space finds the one that a piece fills best, and when a new sequence
would be one too many, the fullest closes.  The sequences still open when a
task ends are gathered over many tasks and packed once more, as whole blocks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.llm.byte_bpe import Encoder
from linkgraph.llm.texts import text_chunks
from linkgraph.llm.vocabulary import fast_encoding, json_ranks
from linkgraph.plans.tables import write_table

#: Tokens in a sequence, and sequences that are open at a time.
SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 256
#: Tasks whose open sequences are packed together at the end.
TASKS_TOGETHER = 64

PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


#: Runs of white space that the library's pattern is kept away from: it runs out of stack at about a million.
_LONG_BLANK = regex.compile(r"\s{100000,}")


@lru_cache(maxsize=2)
def _merger(vocabulary: bytes) -> Encoder:
    return Encoder(json_ranks(vocabulary)[0])


def encode(text: str, vocabulary: bytes) -> np.ndarray:
    """Token ids of a whole text as the tokenizer library gives them."""
    library, parts, start = fast_encoding(vocabulary), [], 0
    for run in _LONG_BLANK.finditer(text) if len(text) > 100_000 else ():
        # The last blank before a word goes with the word, the others are one piece.
        ends = run.end() == len(text) or text.startswith(tuple(library.special_tokens_set), run.end())
        end = run.end() if ends else run.end() - 1
        parts += [library.encode_to_numpy(text[start : run.start()], allowed_special="all")]
        parts += [_merger(vocabulary).encode_pieces([text[run.start() : end].encode()])[0]]
        start = end
    last = library.encode_to_numpy(text[start:], allowed_special="all")
    return np.concatenate([*parts, last]) if parts else last


class OpenSequences:
    """Bounded-space best fit for items no longer than a sequence."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free = 0  # bit f is set while a sequence with f free tokens is open
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.count = self.begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for an item; sequences are numbered from 0."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.begun
            self.begun += 1
            if self.count == self.most and length < self.capacity:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
        if space > length:
            self.by_free[space - length].append(number)
            self.free |= 1 << (space - length)
            self.count += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.by_free[space].pop()
        if not self.by_free[space]:
            self.free &= ~(1 << space)
        self.count -= 1
        return number

    def open_numbers(self) -> set[int]:
        return {number for numbers in self.by_free.values() for number in numbers}


def _pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(number, start, ids) of a document's pieces; only the first may be shorter."""
    first = len(ids) % capacity or min(len(ids), capacity)
    cuts = [0, *range(first, len(ids) + 1, capacity)]
    for number, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        yield number, start, ids[start:end]


def _pack_texts(docs: DataFrame, vocabulary: bytes, end_id: int, capacity: int, most: int) -> DataFrame:
    """Pack within each task; ``still_open`` marks sequences that may take more."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = f"{PLACED}, still_open boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, base = OpenSequences(capacity, most), TaskContext.get().partitionId() << 32
        names = [field.split()[0] for field in schema.split(", ")]
        waiting: dict[int, list[tuple]] = defaultdict(list)  # rows of the open sequences
        for batch in batches:
            for part in text_chunks(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(encode(text, shared.value), end_id).astype("<u4")
                    for number, start, own in _pieces(ids, capacity):
                        sequence, offset = sequences.place(len(own))
                        crc = zlib.crc32(own.tobytes())
                        waiting[sequence].append((doc_id, number, start, len(own), crc, base + sequence, offset))
                still = sequences.open_numbers()
                for sequence in [s for s in waiting if s not in still]:
                    rows += [(*row, False) for row in waiting.pop(sequence)]
                yield _batch(rows, names)
        yield _batch([(*row, True) for own in waiting.values() for row in own], names)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"piece": pa.int32(), "still_open": pa.bool_()}
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)], names
    )


def _merge_open(rows: DataFrame, capacity: int) -> DataFrame:
    """Pack the open sequences of :data:`TASKS_TOGETHER` tasks as blocks, longest first.

    A task leaves :data:`OPEN_SEQUENCES` at most, so a group stays small however large the input.
    """

    def merge(table: pa.Table) -> pa.Table:
        numbers, block = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
        filled = np.bincount(block, weights=table["length"].to_numpy()).astype(np.int64)
        sequences = OpenSequences(capacity, len(filled) + 1)
        target, shift = np.empty_like(filled), np.empty_like(filled)
        names: list[int] = []  # a merged sequence keeps the id of its first block
        for i in np.argsort(-filled, kind="stable").tolist():
            number, shift[i] = sequences.place(int(filled[i]))
            if number == len(names):
                names.append(int(numbers[i]))
            target[i] = names[number]
        moved = {"sequence_id": target[block], "offset": table["offset"].to_numpy() + shift[block]}
        return pa.table({name: moved.get(name, table[name]) for name in table.column_names})

    tasks = F.floor(F.shiftright("sequence_id", 32) / TASKS_TOGETHER)
    return rows.groupBy(tasks).applyInArrow(merge, PLACED)


def pack_documents(
    docs: DataFrame,
    vocabulary: bytes,
    end_id: int = 2,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Encode whole documents and place them in sequences of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.
    ``vocabulary`` is the content of a JSON tokenizer file; ``end_id`` follows
    every document, so a null or empty text is one token long.  Only documents
    longer than a sequence are cut, into full sequences after a first piece
    that holds the remainder.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  The pieces of a sequence follow each other without
    gaps from offset 0.  Repeated rows are packed as often as they occur, and
    an empty table gives no rows.

    The placed pieces are written to the checkpoint folder once, before the
    sequences left open are merged: a few numbers per piece, no text.
    """
    spark = docs.sparkSession
    placed = write_table(
        _pack_texts(docs, vocabulary, end_id, capacity, open_sequences), storage.new_work_dir(spark, "packing")
    )
    columns = [c for c in placed.columns if c != "still_open"]
    merged = _merge_open(placed.where("still_open").select(columns), capacity)
    return placed.where("not still_open").select(columns).unionByName(merged)
