"""Finding license notices inside texts.

A notice is a set of five-word shingles.  Every text is covered by windows that
overlap by half, in sizes that double, so each notice lies whole in a window of
about its own size.  Min-hash bands of the windows retrieve the notices that
they may hold, and the share of the notice's shingles that really stand there
decides.  Versions and variants of a license differ in few words, so the words
that tell a notice from similar ones of other licenses must stand there too.
At least a quarter of such a window is the notice, so with
:data:`BANDS` bands of one row each the chance to miss a whole notice is one in
ten thousand at worst.

A line ``SPDX-License-Identifier`` is no notice but names its licenses outright,
mostly in fewer words than a shingle has, so it is read as it stands.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.license_notices import all_notices
from linkgraph.llm.shingles import SHINGLE_WORDS, count_words, shingle_hashes
from linkgraph.llm.texts import text_chunks

BANDS = 32
#: Share of a notice's shingles that must stand in the text.
CONTAINMENT = 0.8

#: A notice of another license is a rival if it holds this share of a notice's shingles.
RIVAL = 0.5

_IDENTIFIER = r"[A-Za-z0-9][A-Za-z0-9.+-]*+"
_DECLARATION = re.compile(rf"SPDX-License-Identifier:[ \t(]*+({_IDENTIFIER}(?:[ \t)]++(?:AND|OR|WITH)[ \t(]++{_IDENTIFIER})*+)")
#: An identifier in an expression, without its terms on later versions; exceptions follow WITH.
_DECLARED = re.compile(rf"(WITH[ \t(]+)?({_IDENTIFIER})")
_LATER = re.compile(r"(-only|-or-later|\+)?[.-]*$")

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 32, BANDS, dtype=np.uint32) | np.uint32(1)


def _level(size: int) -> int:
    """Blocks of ``2 ** level`` shingles; two in a row hold any notice of ``size`` shingles, wherever it begins."""
    return (size - 1).bit_length()


class Scanner:
    """Finds notices, given as texts by license, in texts."""

    def __init__(self, notices: dict[str, tuple[str, ...]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        self.sets = list(map(np.unique, shingle_hashes([text for texts in notices.values() for text in texts])))
        if any(len(own) == 0 for own in self.sets):
            raise ValueError("a notice needs words")
        self.telling: dict[int, list[np.ndarray]] = {}
        # For each level that has notices: by band, the notices with a smallest value,
        # and a filter on the upper half of that value.
        self.levels: dict[int, tuple[list[dict[int, list[int]]], np.ndarray]] = {}
        for number, own in enumerate(self.sets):
            empty = [defaultdict(list) for _ in range(BANDS)], np.zeros((BANDS, 1 << 16), dtype=bool)
            by_value, known = self.levels.setdefault(_level(len(own)), empty)
            for band, value in enumerate((own * _FACTORS[:, None]).min(axis=1).tolist()):
                by_value[band][value].append(number)
                known[band, value >> 16] = True

    def _told_apart(self, notice: int, held: np.ndarray) -> bool:
        """True if most shingles that a notice has and a rival lacks are held, for every rival."""
        if notice not in self.telling:
            own, name = self.sets[notice], self.names[notice]
            others = (own[~np.isin(own, other)] for other, known in zip(self.sets, self.names, strict=True) if known != name)
            self.telling[notice] = [lacking for lacking in others if 0 < len(lacking) <= (1 - RIVAL) * len(own)]
        return all(2 * np.isin(lacking, held).sum() > len(lacking) for lacking in self.telling[notice])

    def _candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(first shingle, end, notice) of windows that share a band with a notice."""
        found, largest = set(), np.uint32(2**32 - 1)
        for band in range(BANDS):
            blocks = shingles * _FACTORS[band]
            for level in range(max(self.levels, default=-1) + 1):
                if level in self.levels:
                    by_value, known = self.levels[level]
                    windows = np.minimum(blocks, np.append(blocks[1:], largest))
                    for i in np.flatnonzero(known[band][windows >> np.uint32(16)]).tolist():
                        for notice in by_value[band].get(int(windows[i]), ()):
                            found.add((i << level, (i + 2) << level, notice))
                if len(blocks) % 2:
                    blocks = np.append(blocks, largest)
                blocks = np.minimum(blocks[::2], blocks[1::2])
        return found

    def scan(self, texts: list[str], containment: float = CONTAINMENT) -> list[tuple[int, str, float, int, int]]:
        """(text, license, share of the notice, first word, end) for each license of a text, at its best place.

        Of licenses whose notices overlap, only the one with more matching words is found.
        """
        own = shingle_hashes(texts)
        ends = np.cumsum([len(shingles) for shingles in own], dtype=np.int64)
        every, places = np.concatenate([np.empty(0, dtype=np.uint32), *own]), defaultdict(set)
        for start, end, notice in self._candidates(every) if len(every) else ():
            # A window may reach over several short texts.
            for text in range(*np.searchsorted(ends, [start, min(end, len(every)) - 1], side="right") + [0, 1]):
                begin = int(ends[text]) - len(own[text])
                first, last = max(start, begin), min(end, int(ends[text]))
                held = first + np.flatnonzero(np.isin(every[first:last], self.sets[notice]))
                matching = np.unique(every[held])
                share = len(matching) / len(self.sets[notice])
                if share >= containment and self._told_apart(notice, matching):
                    words = int(held[0]) - begin, int(held[-1]) - begin + SHINGLE_WORDS
                    places[text].add((-len(matching), -share, self.names[notice], *words))
        return [(text, *found) for text in sorted(places) for found in self._best(places[text])]

    @staticmethod
    def _best(places: set[tuple[int, float, str, int, int]]) -> list[tuple[str, float, int, int]]:
        """The place of each license with most matching words, without overlaps between licenses."""
        taken: dict[int, str] = {}
        best: dict[str, tuple[float, int, int]] = {}
        for _, share, name, first, end in sorted(places):
            if all(taken.get(word, name) == name for word in range(first, end)):
                taken.update(dict.fromkeys(range(first, end), name))
                best.setdefault(name, (-share, first, end))
        return [(name, *best[name]) for name in sorted(best)]


def declared_licenses(text: str) -> list[tuple[str, int, int]]:
    """(license, first word, end) for each license that a line ``SPDX-License-Identifier`` names."""
    found, words, at = [], 0, 0
    for line in _DECLARATION.finditer(text) if "SPDX-License-Identifier" in text else ():
        words += count_words(text[at : line.start()])
        end = words + count_words(line[0])
        names = (name for exception, name in _DECLARED.findall(line[1]) if not exception and name not in ("AND", "OR"))
        found += [(_LATER.sub("", name), words, end) for name in names]
        words, at = end, line.end()
    return found


def _all_licenses(scanner: Scanner, texts: list[str], containment: float) -> Iterator[tuple[int, str, float, int, int]]:
    """The notices in some texts and the licenses that only a declaration names."""
    seen = set()
    for text, name, *place in scanner.scan(texts, containment):
        seen.add((text, name))
        yield text, name, *place
    for text, content in enumerate(texts):
        for name, first, end in declared_licenses(content):
            if (text, name) not in seen:
                seen.add((text, name))
                yield text, name, 1.0, first, end


def find_licenses(
    docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, containment: float = CONTAINMENT
) -> DataFrame:
    """License notices in whole texts: ``doc_id, license, containment, first_word, end_word``.

    ``docs`` needs ``doc_id`` and ``text``; ``notices`` lists the wordings of
    each license, all known ones by default.  One row per input row and
    license found, at the place that holds most of a wording; words are counted
    from 0.  Where notices of two licenses overlap, the longer match counts.
    Case, signs and line breaks make no difference.  Lines that begin with
    ``SPDX-License-Identifier:`` count as notices of the licenses they name.  Null texts, empty texts and
    texts without notices give no rows.
    """
    notices = all_notices() if notices is None else notices
    schema = "doc_id bigint, license string, containment double, first_word bigint, end_word bigint"
    kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                ids, texts = (column.to_pylist() for column in part.columns)
                rows = [(ids[text], *found) for text, *found in _all_licenses(scanner, texts, containment)]
                columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "license", "containment", "first_word", "end_word"],
                )

    rows = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, schema)
