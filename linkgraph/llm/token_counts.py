"""Counting tokens without merging the pieces that are tokens themselves.

Most pieces of ordinary text are whole vocabulary entries.  Before the job
starts, every vocabulary string is encoded alone; those that come back as a
single token are proven shortcuts.  A task counts one token for each such
piece and merges only the distinct pieces that are left.
"""

from __future__ import annotations

import re
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linkgraph.llm.byte_bpe import Encoder
from linkgraph.llm.texts import map_texts
from linkgraph.llm.vocabulary import json_ranks, split_pieces


def whole_tokens(content: bytes) -> list[str]:
    """The vocabulary strings that encode alone as exactly one token.

    ``content`` is a JSON vocabulary of a plain byte-level BPE.  Entries that
    are no valid text on their own are left out, and so are special tokens,
    which are found before a text is split.
    """
    ranks, _ = json_ranks(content)
    tokenizer, known = Tokenizer.from_str(content.decode()), []
    for token in ranks:
        with suppress(UnicodeDecodeError):
            known.append(token.decode())
    alone = tokenizer.encode_batch_fast(known, add_special_tokens=False)
    return [text for text, found in zip(known, alone, strict=True) if len(found.ids) == 1]


class Counter:
    """Counts the tokens of texts as the tokenizer library does."""

    def __init__(self, content: bytes, whole: tuple[str, ...]):
        ranks, special = json_ranks(content)
        self.encoder = Encoder(ranks)
        self.whole = frozenset(whole)
        self.special = sorted(special, key=len, reverse=True)
        self.find_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string inside a text is one token."""
        totals, rest = [], []
        for text in texts:
            parts = self.find_special.split(text) if any(s in text for s in self.special) else [text]
            pieces = [piece for part in parts for piece in split_pieces(part)]
            merged = [piece for piece in pieces if piece not in self.whole]
            totals.append(len(parts) - 1 + len(pieces) - len(merged))
            rest.append(merged)
        sizes = np.concatenate(([0], np.cumsum(self.encoder.piece_sizes(rest))))
        ends = np.cumsum([0, *map(len, rest)])
        return (np.array(totals, dtype=np.int64) + np.diff(sizes[ends])).tolist()


@lru_cache(maxsize=2)
def _counter(content: bytes, whole: tuple[str, ...]) -> Counter:
    return Counter(content, whole)


def count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token counts of whole texts: ``doc_id, n_bytes, n_tokens``, one row per input row.

    ``vocabulary`` is the content of a JSON tokenizer file.  Counts are those
    of the tokenizer library without begin or end tokens; special strings
    inside a text count as their special token.  Null counts as empty, which
    has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, tuple(whole_tokens(vocabulary))))

    def prepare():
        counter = _counter(*shared.value)
        return lambda texts: [
            pa.array([len(text.encode()) for text in texts], pa.int64()),
            pa.array(counter.count(texts), pa.int64()),
        ]

    return map_texts(docs, "n_bytes bigint, n_tokens bigint", prepare)
