"""Reading the vocabulary files of byte-level BPE tokenizers.

The files are read where the job starts and travel to the tasks with the
job, so executors need no copy.  They hold a few megabytes at most.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import regex
import tiktoken

#: The pattern that cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN).findall
_LETTERS = regex.compile(r"\p{L}*").fullmatch
#: The same pieces, found faster, for texts whose characters beyond ASCII are all letters.
_SPLIT_LETTERS = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z\x80-\U0010ffff]+| ?[0-9]+| ?[^\sA-Za-z0-9\x80-\U0010ffff]+|\s+(?!\S)|\s+", re.ASCII
).findall


def split_pieces(text: str) -> list[str]:
    """The pieces of a text that are encoded separately, in order."""
    if text.isascii() or _LETTERS("".join(c for c in set(text) if c > "\x7f")):
        return _SPLIT_LETTERS(text)
    return _SPLIT(text)


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of a base64 token and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a JSON vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def check_plain_byte_level(spec: dict) -> None:
    """Refuse tokenizers with steps besides byte-level splitting and merging."""
    before = spec["pre_tokenizer"] or {}
    plain = (
        spec["normalizer"] is None
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and spec["model"]["type"] == "BPE"
        and not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    )
    if not plain:
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def json_ranks(content: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks of ordinary tokens, and ids of special ones, from a JSON vocabulary.

    Ids serve as ranks, so the vocabulary's merges must be in their order.
    """
    spec = json.loads(content)
    check_plain_byte_level(spec)
    letters, special = _byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of this vocabulary are not in the order of their ids")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}, special


@lru_cache(maxsize=2)
def fast_encoding(content: bytes) -> tiktoken.Encoding:
    """An encoder for a JSON vocabulary; special strings inside a text become their special ids."""
    ranks, special = json_ranks(content)
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
