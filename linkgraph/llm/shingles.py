"""Five-word shingles of texts as hash values."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Bytes of text that are hashed together, so that the working arrays stay in cache.
GROUP_BYTES = 1 << 17

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_KEYS = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_IN_WORD = np.array([b > 127 or chr(b).isalnum() or b == ord("_") for b in range(256)])
_GAP = re.compile(r"\W")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of an odd number and of its inverse, as far as needed."""

    def __init__(self):
        self.size = 0

    def __call__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > self.size:
            self.size = max(size, 2 * GROUP_BYTES)
            self.up, self.down = (np.cumprod(np.full(self.size, x, dtype=np.uint64)) for x in (_ODD, _INVERSE))
        return self.up[:size], self.down


_POWERS = _Powers()


def _plain(text: str) -> bytes:
    """Lower-case UTF-8 in which signs beyond ASCII are spaces."""
    text = text.lower()
    if not text.isascii():
        signs = {ord(c): " " for c in set(text) if c > "\x7f" and unicodedata.category(c)[0] in "PSZC"}
        text = text.translate(signs) if signs else text
    return text.encode()


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about ``GROUP_BYTES`` characters, cut between words."""
    start = 0
    while len(text) - start > GROUP_BYTES and (gap := _GAP.search(text, start + GROUP_BYTES)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    """Hash of every word of some texts: a polynomial over its bytes."""
    encoded = [_plain(text) for text in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data].view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_KEYS[data] * up, out=total[1:])
    begins = np.cumsum([len(own) + 1 for own in encoded])[:-1]
    return np.split((total[ends] - total[starts]) * down[starts], np.searchsorted(starts, begins))


def _grouped(texts: list[str]) -> Iterator[np.ndarray]:
    """Word hashes of each text."""
    group, size = [], 0
    for text in texts:
        if len(text) > GROUP_BYTES:
            yield from _word_hashes(group) if group else ()
            group, size = [], 0
            yield np.concatenate([_word_hashes([part])[0] for part in _parts(text)])
            continue
        group.append(text)
        size += len(text)
        if size > GROUP_BYTES:
            yield from _word_hashes(group)
            group, size = [], 0
    yield from _word_hashes(group) if group else ()


def count_words(text: str) -> int:
    """Number of words of a text, as its shingles are made of."""
    return len(next(_grouped([text])))


def shingle_hashes(texts: list[str], bits: int = 32) -> list[np.ndarray]:
    """Hashes of every run of five words of each text, in text order, ignoring case and signs.

    Hashes of 32 ``bits`` are the upper halves of those of 64.

    A text of one to four words has a single shingle; one without words has none.
    """
    found = []
    for words in _grouped(texts):
        size = min(SHINGLE_WORDS, len(words))
        total = np.zeros(len(words) - size + 1 if size else 0, dtype=np.uint64)
        for i in range(size):
            total = total * _ODD + words[i : i + len(total)]
        total = mixed(total)
        found.append(total if bits == 64 else (total >> np.uint64(32)).astype(np.uint32))
    return found
