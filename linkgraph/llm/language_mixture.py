"""Language identification that allows for several languages in one text.

A text is seen as byte trigrams drawn from a mixture of languages.
Expectation-maximisation estimates the share of each language, and a
likelihood penalised by the number of languages decides which of them the text
really holds, so a few foreign words do not make a text multilingual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.texts import map_texts, text_chunks

#: Labelled texts that the model learns from, about, for each language.
SAMPLE_TEXTS = 3000
#: Trigrams are counted in this many buckets.
BUCKETS = 1 << 16
SMOOTHING = 0.5
ROUNDS = 12
#: Cost of one more language, in units of the logarithm of the number of trigrams.
#: Neighbouring trigrams share letters, so each counts for less than a full observation.
LANGUAGE_COST = 5.0
#: Answer for texts without letters.
UNDETERMINED = "und"

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32


def trigram_buckets(text: str) -> np.ndarray:
    """Bucket of every byte trigram of the lower-case text; signs and digits count as spaces."""
    data = _PLAIN[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    grams = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    grams = grams[(grams >> 8 != 0x2020) & (grams != 0x202020)]  # not what follows a double space
    return (grams * np.uint32(0x9E3779B1)) >> 16


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    buckets = trigram_buckets(text)
    if len(buckets) < 4000:
        return np.unique(buckets, return_counts=True)
    counts = np.bincount(buckets, minlength=BUCKETS)
    held = np.flatnonzero(counts)
    return held, counts[held]


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and the probability of each trigram bucket in them (buckets x languages).

    ``labelled`` needs ``doc_id, text, lang``; rows without text or language
    are ignored.  About ``sample_texts`` whole texts of each language are
    counted, picked by a hash of their id.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((BUCKETS, 0), dtype=np.float32)
    shares = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, sample_texts / sizes[k]))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(draw < shares[F.col("lang")]).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    held, counts = _counts(text)
                    totals[languages.index(lang), held] += counts
        lang, bucket = np.nonzero(totals)
        columns = [lang.astype(np.int32), bucket.astype(np.int32), totals[lang, bucket]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["lang", "bucket", "seen"])

    found = sample.mapInArrow(run, "lang int, bucket int, seen bigint").groupBy("lang", "bucket").agg(F.sum("seen").alias("seen"))
    table, seen = found.toArrow(), np.full((BUCKETS, len(languages)), SMOOTHING)
    seen[table["bucket"].to_numpy(), table["lang"].to_numpy()] += table["seen"].to_numpy()
    return languages, (seen / seen.sum(axis=0)).astype(np.float32)


def _mixtures(likely: np.ndarray, counts: np.ndarray, starts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text after expectation-maximisation, and their log-likelihood.

    ``likely`` and ``counts`` hold the trigrams of all texts one after the
    other, ``starts`` where each text begins, ``shares`` the first guess;
    languages with share 0 stay out.
    """
    sizes = np.diff(starts, append=len(counts))
    totals = np.add.reduceat(counts, starts)[:, None]
    for _ in range(ROUNDS):
        parts = likely * np.repeat(shares, sizes, axis=0)
        parts *= (counts / parts.sum(axis=1))[:, None]
        shares = np.add.reduceat(parts, starts, axis=0) / totals
    fit = np.einsum("ij,ij->i", likely, np.repeat(shares, sizes, axis=0))
    return shares, np.add.reduceat(counts * np.log(fit), starts)


def infer(texts: list[str], probabilities: np.ndarray) -> np.ndarray:
    """Language shares of each text (texts x languages); all 0 for texts without letters."""
    found = np.zeros((len(texts), probabilities.shape[1]), dtype=np.float32)
    rows = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
    if not rows or not found.shape[1]:
        return found
    held, counts = zip(*(_counts(texts[i]) for i in rows), strict=True)
    sizes = np.array([len(own) for own in held])
    likely, counts = probabilities[np.concatenate(held)], np.concatenate(counts).astype(np.float32)
    starts = np.cumsum(sizes) - sizes
    texts_left, totals = np.array(rows), np.add.reduceat(counts, starts)
    shares, _ = _mixtures(likely, counts, starts, np.full((len(rows), found.shape[1]), 1 / found.shape[1], np.float32))
    order = np.argsort(-shares, axis=1, kind="stable")
    alone = np.add.reduceat(counts[:, None] * np.log(likely), starts, axis=0)
    order[:, 0] = alone.argmax(axis=1)  # the best single language comes first, the others by their share
    rest = np.where(np.arange(shares.shape[1]) == order[:, :1], np.inf, shares)
    order = np.argsort(-rest, axis=1, kind="stable")
    best = alone.max(axis=1)
    found[texts_left, order[:, 0]] = 1
    for size in range(2, shares.shape[1] + 1):
        chosen = np.zeros_like(shares)
        np.put_along_axis(chosen, order[:, :size], np.float32(1 / size), axis=1)
        tried, fit = _mixtures(likely, counts, starts, chosen)
        better = fit - LANGUAGE_COST * (size - 1) * np.log(totals) > best
        if not better.any():
            break
        found[texts_left[better]] = tried[better]
        best = np.where(better, fit - LANGUAGE_COST * (size - 1) * np.log(totals), best)
        # Only texts that gained from this language can gain from one more.
        keep = np.repeat(better, sizes)
        likely, counts, sizes = likely[keep], counts[keep], sizes[better]
        texts_left, totals, shares, order, best = (x[better] for x in (texts_left, totals, shares, order, best))
        starts = np.cumsum(sizes) - sizes
    return found


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Main language of every whole text: ``doc_id, lang_pred, score, languages``.

    Learns from ``labelled`` and reads only ``doc_id`` and ``text`` of
    ``docs``.  ``score`` is the main language's share of the text and
    ``languages`` maps every language found to its share.  Null texts and texts
    without letters get :data:`UNDETERMINED` and score 0, and so does every
    text if nothing is labelled.  One row per input row.
    """
    languages, probabilities = learn(labelled)
    shared = docs.sparkSession.sparkContext.broadcast(probabilities)
    fields = "lang_pred string, score double, languages map<string,double>"

    def prepare():
        def work(texts: list[str]) -> list[pa.Array]:
            shares = infer(texts, shared.value).astype(float)
            held = [{languages[j]: min(row[j], 1.0) for j in np.flatnonzero(row)} for row in shares]
            names = [max(own, key=own.get) if own else UNDETERMINED for own in held]
            scores = [max(own.values(), default=0.0) for own in held]
            kind = pa.map_(pa.string(), pa.float64())
            return [pa.array(names, pa.string()), pa.array(scores), pa.array([list(own.items()) for own in held], kind)]

        return work

    return map_texts(docs, fields, prepare)


def training_third(doc_id: Column) -> Column:
    """Remainder by 3 of the CRC-32 of an id's decimal digits, to hold a third of the documents out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3
