"""Finding and masking personal data: emails, IP addresses, card and phone numbers.

Values in a standard form are found by pattern and check digit.  Values in
other forms (a phone number without country code, an email with the @ spelled
out) are proposed by generators that miss little and overlap freely.
Gradient-boosted trees judge each proposal by its format and its surroundings,
and a threshold calibrated on held-back examples decides.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.boosted_trees import BoostedTrees, fit
from linkgraph.llm.texts import map_texts, text_chunks

KINDS = ("email", "ip", "card", "phone")
#: Texts that training examples come from, about, and examples of one text at most.
SAMPLE_TEXTS = 5000
EXAMPLES_PER_TEXT = 20
#: Share of right answers that a threshold must reach on held-back examples.
PRECISION = 0.99

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
# A number never begins inside a run of digits, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE_NUMBER = re.compile(r"(?<![\w+(.-])[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,18}(?![\w]|[.-][0-9])")
# Values that stand next to other numbers, which the standard patterns run into.
_CARD_ALONE = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])")
_PHONE_ALONE = re.compile(r"(?<![\w])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])")
_LOOSE_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?[\[(]?\.[\])]? ?[0-9]{1,3}){3}(?![\w]|\.[0-9])")
_AT = r" ?(?:@|[\[({] ?at ?[\])}]| at ) ?"
_DOT = r" ?(?:\.|[\[({] ?dot ?[\])}]| dot ) ?"
_LOOSE_EMAIL = re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{2,63}}){{1,4}}(?![\w])", re.I)
_SPELLED = re.compile(r"[\[({] ?(?:at|dot) ?[\])}]| dot |@ | @", re.I)
_DATE = re.compile(r"(?:1[89]|20)[0-9]{2}([-./ ])(?:0?[1-9]|1[0-2])\1[0-3]?[0-9]|[0-3]?[0-9]([-./ ])[0-3]?[0-9]\2(?:1[89]|20)[0-9]{2}")

#: Words near a value that speak for its kind.
CUES = {
    "email": re.compile(r"mail|contact|write|reach", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|login", re.I),
    "card": re.compile(r"card|visa|credit|debit|payment", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|contact|whatsapp", re.I),
}


def luhn(digits: str) -> bool:
    """True if the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def standard_spans(text: str) -> list[Span]:
    """Personal data in standard form, by kind as in :data:`KINDS`, then by place."""
    found: list[Span] = []
    reached = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > reached and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            reached = match.end()
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def proposals(text: str) -> list[Span]:
    """Spans that might be personal data in another form; they may overlap."""
    found: list[Span] = []
    if _SPELLED.search(text):
        found += [("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _LOOSE_IP.finditer(text)]
        for m in _LOOSE_NUMBER.finditer(text):
            digits = sum(map(str.isdigit, m[0]))
            found += [("card", *m.span())] * (13 <= digits <= 19) + [("phone", *m.span())] * (7 <= digits <= 15)
        found += [("card", *m.span()) for m in _CARD_ALONE.finditer(text)]
        found += [("phone", *m.span()) for m in _PHONE_ALONE.finditer(text)]
    return list(dict.fromkeys(found))


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a span."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 10]
    digits = "".join(c for c in value if "0" <= c <= "9")
    groups = [len(group) for group in re.findall(r"[0-9]+", value)] or [0]
    near = before + after
    return [
        KINDS.index(kind),
        len(value),
        len(digits),
        len(groups),
        max(groups),
        min(groups),
        groups[-1],
        len({c for c in value if not c.isalnum()}),
        value.count("."),
        value.count(" "),
        value.count("-"),
        value.startswith("("),
        luhn(digits) if len(digits) > 1 else 0,
        int(digits[:1] or 0),
        max((int(group[:4]) for group in re.findall(r"[0-9]+", value)), default=0),
        bool(CUES[kind].search(before)),
        bool(re.search(r"[$€£%#=]|\bno\b|\bid\b|order|version|date", near, re.I)),
        sum(c.isdigit() for c in near),
        bool(re.search(r"\[|\(|\bat\b|\bdot\b", value, re.I)),
    ]


def _disguised(kind: str, value: str, rng: random.Random) -> str:
    """The same value in another form people write it in."""
    if kind == "email":
        at, dot = rng.choice([(" at ", " dot "), ("[at]", "[dot]"), (" (at) ", "."), (" @ ", ".")])
        return value.replace("@", at).replace(".", dot)
    if kind == "ip":
        return value.replace(".", rng.choice(["[.]", "(.)", " . "]))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        return rng.choice(["/", ".", "  "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    national = re.sub(r"\D", "", value)[-10:]
    layout = rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"])
    return layout.format(national[:3], national[3:6], national[6:])


def _look_alike(kind: str, rng: random.Random) -> str:
    """Something of similar looks that is no personal data: a version, a date, a count, a serial number."""

    def number(size: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(size))

    if kind == "email":
        return rng.choice(["see you at noon. Bring it", "look at this. Then", "works at scale. More"])
    if kind == "ip":
        return f"{rng.randrange(300, 999)} . {rng.randrange(999)} . {number(3)} . {number(2)}"
    if kind == "card":
        return number(rng.randrange(13, 19))
    year, month, day = rng.randrange(1900, 2100), rng.randrange(1, 13), rng.randrange(1, 29)
    return rng.choice(
        [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", number(rng.randrange(7, 13)), f"{year} - {year + 5}"]
        + [f"{rng.randrange(1, 999)} {number(3)} {number(3)}", f"{day:02}/{month:02}/{year} {number(2)}"]
    )


def _invented(kind: str, rng: random.Random) -> str:
    """A made-up value in standard form."""

    def number(size: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(size))

    if kind == "email":
        first, last, host = ("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(3, 9))) for _ in range(3))
        return f"{first}{rng.choice(['.', '_', ''])}{last}@{host}.{rng.choice(['com', 'org', 'net', 'de', 'co.uk'])}"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        start = rng.choice("3456") + number(14)
        return next(start + last for last in "0123456789" if luhn(start + last))
    return f"+{rng.randrange(1, 99)} {rng.randrange(200, 999)} {rng.randrange(200, 999)} {number(4)}"


def _surely_none(kind: str, value: str) -> bool:
    """True if a proposal cannot be personal data: a wrong check digit, a date, the end of a sentence."""
    if kind == "email":
        return bool(re.search(r"\. [A-Z]", value))
    if kind == "ip":
        return any(int(part) > 255 for part in re.findall(r"[0-9]+", value))
    if kind == "card":
        return not luhn(re.sub(r"[^0-9]", "", value))
    return bool(_DATE.fullmatch(value))


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """(features, label) made from the standard values of a text and from an invented one of each kind.

    Standard values stay in their own surroundings, invented ones stand between
    two words of the text.  Every value is written in another form and put next
    to another number (label 1), and replaced by something of similar looks
    (label 0).  Proposals that miss the value's exact place count as 0.  Of the
    text's other proposals only those that are surely no personal data are
    used, as 0; the rest may be just what the model is to find.
    """
    rng = random.Random(zlib.crc32(text.encode()))
    standard = standard_spans(text)
    values = [(kind, text[start:end], text[max(0, start - 60) : start], text[end : end + 60]) for kind, start, end in standard[:EXAMPLES_PER_TEXT]]
    for kind in KINDS:
        gap = text.find(" ", rng.randrange(len(text) + 1))
        gap = len(text) if gap < 0 else gap
        cue = rng.choice(["", f" {kind}", f" {kind}:"])
        values.append((kind, _invented(kind, rng), f"{text[max(0, gap - 60) : gap]}{cue} ", text[gap : gap + 60]))
    for kind, value, before, after in values:
        number = "".join(rng.choice("0123456789") for _ in range(rng.choice([2, 4, 16])))
        for left, middle, right, label in (
            (before, _disguised(kind, value, rng), after, 1),
            (before, value, f" {number}{after}", 1),
            (f"{before}{number} ", value, after, 1),
            (before, _look_alike(kind, rng), after, 0),
        ):
            changed, place = left + middle + right, (kind, len(left), len(left) + len(middle))
            for span in proposals(changed):
                if span[1] < place[2] and span[2] > place[1]:
                    yield features(changed, span), int(label and span == place)
    taken = _Taken(standard)
    others = [s for s in proposals(text) if taken.is_free(s) and _surely_none(s[0], text[s[1] : s[2]])]
    yield from ((features(text, span), 0) for span in others[:EXAMPLES_PER_TEXT])


@dataclass
class SpanModel:
    """Judges proposals; without a threshold for a kind it adds none of it."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def added(self, text: str, standard: list[Span]) -> list[Span]:
        """Accepted proposals apart from the standard spans and from each other, surest first."""
        if not self.thresholds:
            return []
        free = [s for s in proposals(text) if s[0] in self.thresholds]
        taken = _Taken(standard)
        free = [s for s in free if taken.is_free(s)]
        if not free:
            return []
        chances = self.trees.probability(np.array([features(text, s) for s in free], dtype=float))
        accepted = []
        for i in np.argsort(-chances, kind="stable").tolist():
            if chances[i] >= self.thresholds[free[i][0]] and taken.is_free(free[i]):
                taken.add(free[i])
                accepted.append(free[i])
        return accepted


class _Taken:
    """Places of a text that spans cover already, in buckets, so dense texts stay linear."""

    def __init__(self, spans: list[Span]):
        self.buckets: dict[int, list[tuple[int, int]]] = {}
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        for bucket in range(span[1] >> 6, (span[2] >> 6) + 1):
            self.buckets.setdefault(bucket, []).append(span[1:])

    def is_free(self, span: Span) -> bool:
        near = (held for b in range(span[1] >> 6, (span[2] >> 6) + 1) for held in self.buckets.get(b, ()))
        return not any(start < span[2] and end > span[1] for start, end in near)


def fitted(rows: np.ndarray, labels: np.ndarray) -> SpanModel:
    """The trees and thresholds for examples.

    A fifth of the examples is held back.  The threshold of a kind is the
    lowest at which :data:`PRECISION` of its accepted held-back examples are
    right; a kind that never gets there is left out.
    """
    held_back = np.random.default_rng(1).random(len(rows)) < 0.2
    trees = fit(rows[~held_back], labels[~held_back])
    chances, thresholds = trees.probability(rows[held_back]), {}
    for number, kind in enumerate(KINDS):
        own = rows[held_back][:, 0] == number
        order = np.argsort(-chances[own], kind="stable")
        right = np.cumsum(labels[held_back][own][order]) / np.arange(1, own.sum() + 1)
        if len(good := np.flatnonzero(right >= PRECISION)):
            thresholds[kind] = max(0.5, float(chances[own][order][good[-1]]))
    return SpanModel(trees, thresholds)


def train(docs: DataFrame) -> SpanModel:
    """Fit the trees on examples from about :data:`SAMPLE_TEXTS` texts, picked by a hash of their id."""
    total = docs.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    sample = docs.where(F.col("text").isNotNull() & (draw < SAMPLE_TEXTS / max(total, 1))).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                found = [e for text in part.column(0).to_pylist() for e in examples(text)]
                columns = [pa.array([list(map(float, f)) for f, _ in found], pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([y for _, y in found], pa.int32())], ["x", "y"])

    found = sample.mapInArrow(run, "x array<double>, y int").orderBy("x", "y").toArrow()
    labels = found["y"].to_numpy().astype(float)
    if len(set(labels.tolist())) < 2:
        return SpanModel(None, {})
    return fitted(np.array(found["x"].to_pylist()), labels)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Personal data of every whole text: ``doc_id``, counts, ``standard_spans``, ``spans``.

    ``n_email, n_ip, n_card, n_phone`` count the spans in standard form.  Both
    span columns are ``kind:start:end`` in code points with an exclusive end,
    joined by commas, by kind and then by start; ``spans`` also has what the
    model adds.  Null texts count as empty.  One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train(docs))
    fields = ", ".join(f"n_{kind} bigint" for kind in KINDS) + ", standard_spans string, spans string"

    def prepare():
        def work(texts: list[str]) -> list[pa.Array]:
            standard = [standard_spans(text) for text in texts]
            every = [
                sorted(own + shared.value.added(text, own), key=lambda s: (KINDS.index(s[0]), *s[1:]))
                for text, own in zip(texts, standard, strict=True)
            ]
            counts = [pa.array([sum(s[0] == kind for s in own) for own in standard], pa.int64()) for kind in KINDS]
            return [*counts, pa.array(map(_joined, standard), pa.string()), pa.array(map(_joined, every), pa.string())]

        return work

    return map_texts(docs, fields, prepare)


def masked(text: str, spans: list[Span]) -> str:
    """The text with ``<KIND>`` in place of every span; overlapping spans become one."""
    pieces, reached = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= reached:
            pieces += [text[reached:start], f"<{kind.upper()}>"]
        reached = max(reached, end)
    return "".join([*pieces, text[reached:]])


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars``, if there, adjusted.

    All rows and columns stay; null texts stay null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train(docs))
    names, text_at = docs.columns, docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        standard = standard_spans(text)
        return masked(text, standard + shared.value.added(text, standard))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                columns = list(part.columns)
                columns[text_at] = pa.array([clean(text) for text in part.column(text_at).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays(columns, names)

    changed = docs.mapInArrow(run, docs.schema)
    if "n_chars" not in names:
        return changed
    length = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return changed.withColumn("n_chars", length)
