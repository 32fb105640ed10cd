"""Byte-level BPE on matrices: encode texts to token ids and decode them again.

Texts are cut into pieces by the vocabulary's split pattern.  The distinct
pieces of a chunk of texts are laid out as padded matrices, one for each range
of lengths, and all rows of a matrix are merged together: in each round every
row joins its leftmost pair of lowest rank and closes the gap.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from linkgraph.llm.texts import map_texts
from linkgraph.llm.vocabulary import parse_ranks, split_pieces

#: Rank of a pair that does not merge.
NO_MERGE = np.iinfo(np.int32).max
#: Widths of the matrices; pieces of more bytes are merged one by one.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128)
#: Cells of a matrix at most.
MAX_CELLS = 1 << 19
#: Distinct pieces that a task remembers, about; a piece takes some 200 bytes.
MAX_REMEMBERED = 150_000


class PairRanks:
    """Hash table from pairs of token ids to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (left, right): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.pairs = pairs
        keys = np.array([left << 32 | right for left, right in pairs], dtype=np.uint64)
        values = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.empty = np.uint64(2**64 - 1)
        self.keys = np.full(1 << bits, self.empty, dtype=np.uint64)
        self.values = np.full(1 << bits, NO_MERGE, dtype=np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == self.empty
            _, first = np.unique(slots, return_index=True)
            placed = np.zeros(len(keys), dtype=bool)
            placed[first] = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; negative ids stand for padding and never merge."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        slots = self._slot(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.values[slots], NO_MERGE)
        open_ = np.nonzero((held != keys) & (held != self.empty))
        while len(open_[0]):
            slots[open_] = (slots[open_] + 1) & self.mask
            held, wanted = self.keys[slots[open_]], keys[open_]
            found[open_] = np.where(held == wanted, self.values[slots[open_]], NO_MERGE)
            more = (held != wanted) & (held != self.empty)
            open_ = tuple(axis[more] for axis in open_)
        return found


class Encoder:
    """Encodes pieces and texts by the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.rank = PairRanks(ranks)
        self.of_bytes = self.rank(*np.meshgrid(self.of_byte, self.of_byte, indexing="ij"))
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)  # new pieces get the next number
        self.ids, self.counts = np.empty(0, dtype="<u4"), np.empty(0, dtype=np.int64)

    def _merge_rows(self, data: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Merge the rows of a padded matrix of bytes to the end; -1 pads the result."""
        ids = np.where(inside, self.of_byte[data], np.int32(-1))
        done = np.full_like(ids, -1)
        ranks = np.where(inside[:, 1:], self.of_bytes[data[:, :-1], data[:, 1:]], NO_MERGE)
        rows = np.arange(len(ids))
        while len(rows):
            at = ranks.argmin(axis=1)
            here = np.arange(len(rows))
            best = ranks[here, at]
            going = best != NO_MERGE
            if not going.all():
                done[rows[~going], : ids.shape[1]] = ids[~going]
                rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
                here = np.arange(len(rows))
            if not len(rows):
                break
            # Close the gap: what stands right of the merged pair moves one place to the left.
            moves = np.arange(ids.shape[1] - 1) > at[:, None]
            ids[here, at] = best
            ids = np.where(moves, ids[:, 1:], ids[:, :-1])
            if ids.shape[1] == 1:
                done[rows, :1] = ids
                break
            ranks = np.where(moves[:, :-1], ranks[:, 1:], ranks[:, :-1])
            inner = at < ids.shape[1] - 1
            ranks[here[inner], at[inner]] = self.rank(best[inner], ids[here[inner], at[inner] + 1])
            inner = at > 0
            ranks[here[inner], at[inner] - 1] = self.rank(ids[here[inner], at[inner] - 1], best[inner])
        return done

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, by a queue of pairs over linked places."""
        ids = self.of_byte[np.frombuffer(piece, dtype=np.uint8)].tolist()
        pairs, end = self.rank.pairs, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(rank, i) for i in range(end - 1) if (rank := pairs.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] is None or j >= end or pairs.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j] = rank, None
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
                if (new := pairs.get((rank, ids[after[i]]))) is not None:
                    heapq.heappush(queue, (new, i))
            if before[i] >= 0 and (new := pairs.get((ids[before[i]], rank))) is not None:
                heapq.heappush(queue, (new, before[i]))
        return [i for i in ids if i is not None]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and the number of each piece's."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        counts = np.zeros(len(pieces), dtype=np.int64)
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        begins = np.cumsum(sizes) - sizes
        found = []  # (piece numbers, matrix of ids, -1 pads)
        for low, width in zip((0, *WIDTHS), WIDTHS, strict=False):
            own = np.flatnonzero((sizes > low) & (sizes <= width))
            for start in range(0, len(own), MAX_CELLS // width):
                some = own[start : start + MAX_CELLS // width]
                places = np.arange(width)
                inside = places < sizes[some, None]
                at = np.minimum(begins[some, None] + places, len(data) - 1)
                merged = self._merge_rows(data[at], inside)
                counts[some] = (merged >= 0).sum(axis=1)
                found.append((some, merged))
        for i in np.flatnonzero(sizes > WIDTHS[-1]).tolist():
            merged = np.array([self._merge_long(pieces[i])], dtype=np.int64)
            counts[i] = merged.shape[1]
            found.append((np.array([i]), merged))
        ids = np.empty(counts.sum(), dtype="<u4")
        begins = np.cumsum(counts) - counts
        for some, merged in found:
            held = merged >= 0
            ids[(begins[some, None] + np.arange(merged.shape[1]))[held]] = merged[held]
        return ids, counts

    def _look_up(self, pieces: list[list[str]]) -> np.ndarray:
        """Places of pieces in ``ids`` and ``counts``, encoding those not seen before."""
        if len(self.number) > MAX_REMEMBERED:
            self._forget()
        before = len(self.number)
        total = sum(map(len, pieces))
        places = np.fromiter(map(self.number.__getitem__, chain.from_iterable(pieces)), dtype=np.int64, count=total)
        new = list(islice(reversed(self.number), len(self.number) - before))[::-1]
        ids, counts = self.encode_pieces([piece.encode() for piece in new])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        return places

    def piece_sizes(self, pieces: list[list[str]]) -> np.ndarray:
        """Number of tokens of each piece, in one array."""
        places = self._look_up(pieces)
        return self.counts[places]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        pieces = [split_pieces(text) for text in texts]
        places = self._look_up(pieces)
        own = self.counts[places]
        reached = np.concatenate(([0], np.cumsum(own)))
        begins = np.cumsum(self.counts) - self.counts
        source = np.repeat(begins[places] - reached[:-1], own) + np.arange(reached[-1])
        cuts = reached[np.cumsum([len(own) for own in pieces])]
        return np.split(self.ids[source], cuts[:-1])


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Encoder:
    return Encoder(parse_ranks(content))


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(content).items()}


def _decoded(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode whole texts: ``doc_id, token_ids``, one row per input row.

    ``ranks`` is the content of a rank file.  ``token_ids`` is binary, the ids
    as little-endian unsigned 32-bit numbers.  Null and empty texts have none;
    strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        encoder = _encoder(shared.value)
        return lambda texts: [pa.array([ids.tobytes() for ids in encoder.encode(texts)], pa.binary())]

    return map_texts(docs, "token_ids binary", prepare)


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode whole texts and decode the ids again: ``doc_id, token_ids, decoded``, as the two steps give them.

    One pass over the texts, so that neither ids nor bytes wait between two
    Python stages.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        encoder, tokens = _encoder(shared.value), _tokens(shared.value)

        def work(texts: list[str]) -> list[pa.Array]:
            found = [ids.tobytes() for ids in encoder.encode(texts)]
            return [pa.array(found, pa.binary()), pa.array([_decoded(ids, tokens) for ids in found], pa.binary())]

        return work

    return map_texts(docs, "token_ids binary, decoded binary", prepare)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for; null ids decode to null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])

    def run(batches):
        tokens = _tokens(shared.value)
        for batch in batches:
            found = [None if ids is None else _decoded(ids, tokens) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], schema.names)

    return encoded.mapInArrow(run, schema)
