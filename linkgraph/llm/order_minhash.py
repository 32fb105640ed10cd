"""Document fingerprints that follow edit distance: order min-hashing.

A plain min-hash sees a text as a set of k-mers, so moved paragraphs and
repeated lines leave it unchanged.  Order min-hashing numbers the occurrences
of every k-mer, picks the few (k-mer, occurrence) pairs with the smallest hash
values, puts them back into the order in which they stand in the text and
hashes that tuple.  Two texts share a tuple only if they share the picked
k-mers and their order, so the share of equal tuples follows edit distance
and not just common vocabulary.

Everything here is a DataFrame expression: the fingerprint of a text is
computed inside its row, without Python workers and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a k-mer, tuples in a fingerprint, k-mers in a tuple.
KMER_WORDS = 3
TUPLES = 32
TUPLE_KMERS = 2
#: How one long holds a hash value (upper 33 bits) and a position in the text.
POSITION_BITS = (1 << 31) - 1
HASH_BITS = ~POSITION_BITS
#: Blocks of neighbouring documents per shuffle partition.
BLOCKS_PER_PARTITION = 4
#: Scripts written without spaces between words: Thai and Lao, Burmese, Khmer, kana, Han. Each of their letters
#: counts as a word. Ranges, as asking for a letter's script by name takes several times as long.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
#: Longer runs without a space are no words either and are read letter by letter.
LONGEST_WORD = 40


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body names it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """The words of a text, and the letters of what is written without spaces."""
    def cut(words: Column) -> Column:
        letters = F.transform(words, lambda w: F.when(F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w)))
        return F.when(F.exists(words, lambda w: F.length(w) > LONGEST_WORD), F.flatten(letters)).otherwise(words)

    return _let(F.split(F.regexp_replace(text, UNSPACED, " $0 "), r"\s+"), cut)


def _kmer_hashes(words: Column, k: int) -> Column:
    """Hash of each run of ``k`` words; a text of fewer words is one k-mer."""
    last = F.greatest(F.size(words) - k, F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(k)))
    )


def _numbered(kmers: Column) -> Column:
    """Sorted longs, one per k-mer occurrence: its hash value, then its position.

    Sorting the k-mer hashes with their positions in the low bits lines the
    occurrences of a k-mer up in text order; an occurrence's number is its
    distance from the start of that run, found by halving steps, so a line
    repeated thousands of times stays cheap.
    """
    by_hash = F.sort_array(F.transform(kmers, lambda h, i: h.bitwiseAND(HASH_BITS).bitwiseOR(i)))

    def run_start(runs: Column, i: Column, first: Column) -> Column:
        steps = F.array(*(F.lit(1 << b) for b in reversed(range(31))))
        return F.aggregate(
            steps,
            i,
            lambda at, step: F.when((at >= step) & (F.get(runs, at - step) >= first), at - step).otherwise(at),
        )

    def number(runs: Column) -> Column:
        def one(entry: Column, i: Column) -> Column:
            h = entry.bitwiseAND(HASH_BITS)
            occurrence = F.when(F.get(runs, i - 1) >= h, i - run_start(runs, i, h)).otherwise(0)
            return F.xxhash64(h, occurrence).bitwiseAND(HASH_BITS).bitwiseOR(entry.bitwiseAND(POSITION_BITS))

        return F.transform(runs, one)

    return F.sort_array(_let(by_hash, number))


def fingerprint(
    text: Column, k: int = KMER_WORDS, tuples: int = TUPLES, length: int = TUPLE_KMERS
) -> Column:
    """Order min-hash fingerprint of a text, as a string of comma-separated tuples.

    The hash values of the (k-mer, occurrence) pairs are cut into ``tuples``
    equal ranges, a power of two.  Each range that holds a pair gives one
    tuple, from its ``length`` smallest pairs: the number of the range, a
    colon, and the hash of their k-mers in text order.  Short texts have fewer
    tuples.  Null counts as the empty text, which has one tuple.  Equal texts
    have equal fingerprints; white space only separates words, and where a script
    has none between words, letters take their place.
    """
    if tuples < 2 or tuples & (tuples - 1):
        raise ValueError("tuples must be a power of two")
    shift = 64 - (tuples.bit_length() - 1)

    def group(value: Column) -> Column:
        return F.shiftright(value, shift)

    def picked(values: Column, kmers: Column) -> Column:
        smallest = F.filter(
            values, lambda v, i: (i < length) | (group(F.get(values, i - length)) < group(v))
        )

        def tuple_at(chosen: Column, i: Column, v: Column) -> Column:
            own = F.filter(F.slice(chosen, i + 1, length), lambda other: group(other) == group(v))
            places = F.sort_array(F.transform(own, lambda o: o.bitwiseAND(POSITION_BITS).cast("int")))
            hashed = F.transform(places, lambda at: F.get(kmers, at))
            return F.concat(group(v).cast("string"), F.lit(":"), F.hex(F.xxhash64(hashed)))

        def every(chosen: Column) -> Column:
            first = lambda v, i: (i == 0) | (group(F.get(chosen, i - 1)) < group(v))
            return F.transform(chosen, lambda v, i: F.when(first(v, i), tuple_at(chosen, i, v)))

        return F.array_join(_let(smallest, every), ",")

    return _let(
        _words(F.coalesce(text, F.lit(""))),
        lambda w: _let(_kmer_hashes(w, k), lambda kmers: _let(_numbered(kmers), lambda v: picked(v, kmers))),
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of equal tuples of two fingerprints, 0 to 1; null if either is null."""
    a, b = F.split(one, ","), F.split(other, ",")
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def _block_heads(docs: DataFrame) -> list[int]:
    """Ids that cut the documents into blocks of about equal size, largest id first."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = BLOCKS_PER_PARTITION * partitions
    shares = [i / blocks for i in range(1, blocks + 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * blocks)).first()[0]
    return sorted(set(found or ()), reverse=True)


def _heads_from(bounds: Column, count: int, value: Column) -> Column:
    """How many of ``count`` descending ``bounds`` are at or above ``value``, found by halving steps."""
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(count.bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) >= value, at + step).otherwise(at))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version of it that borrows its neighbour's opening.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; further columns are ignored.
    The next document is the one with the next smaller id (after the smallest:
    the largest).  In the edited text the last third of the code points, rounded
    down, is replaced by as many from the start of the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; one row per input row.  Null text counts as
    empty.  Null ids come last, and rows with equal ids follow each other by
    the hash of their text.  An empty table gives an empty result; a single
    document is its own neighbour.

    Texts move once: documents are dealt to blocks of neighbouring ids, and the
    first document of each block is also sent to the block before it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    heads = _block_heads(docs)
    last = len(heads)
    # One constant, however many heads there are.
    bounds = F.split(F.lit(",".join(map(str, heads))), ",").cast("array<bigint>") if heads else F.lit(None).cast("array<bigint>")
    # Nulls go to the last block.
    block = F.when(F.col("doc_id").isNull() | F.lit(last == 0), last).otherwise(_heads_from(bounds, max(last, 1), F.col("doc_id")))
    before = F.when(F.col("block") == 1, last).otherwise(F.col("block") - 1)
    is_head = F.coalesce(F.get(bounds, F.col("block") - 1) == F.col("doc_id"), F.lit(False))
    own, guest = (F.struct(b.alias("block"), F.lit(g).alias("guest")) for b, g in ((F.col("block"), False), (before, True)))
    dealt = (
        docs.withColumn("block", block)
        .withColumn("seat", F.explode(F.when(is_head, F.array(own, guest)).otherwise(F.array(own))))
        .select("seat.*", "doc_id", "text", F.xxhash64("text").alias("tie"))
    )
    order = Window.partitionBy("block").orderBy("guest", F.desc_nulls_last("doc_id"), "tie")

    def following(column: str) -> Column:
        # Only a table without any id lacks guests; its last row is followed by its first.
        return F.coalesce(F.lead(column).over(order), F.first(column).over(order))

    borrowed = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - borrowed), F.substring("next_text", F.lit(1), borrowed)
    )
    prints = dealt.withColumn("next_text", following("text")).select(
        "block",
        "guest",
        "doc_id",
        "tie",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        F.when(~F.col("guest"), fingerprint(edited)).alias("edited_fingerprint"),
    )
    return (
        prints.withColumn("next_fingerprint", following("fingerprint"))
        .where(~F.col("guest"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )
