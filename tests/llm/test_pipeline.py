"""Stages of the corpus pipeline on small tables whose ids repeat or are missing."""

import numpy as np
import pyarrow as pa

import corpus_pipeline
from linkgraph.llm.chosen_path_join import _links
from linkgraph.llm.shingles import shingle_hashes

ENGLISH = "the cat sat on the mat and looked at the birds in the old garden near the river"
OTHER = "a completely different story about ships that cross the sea in winter storms at night"


def test_short_texts_keep_different_hashes():
    texts = [f"user {i} signed in" for i in range(400_000)]
    assert len(np.unique(np.concatenate(shingle_hashes(texts, bits=64)))) == len(texts)


def test_one_of_similar_texts_stays_whatever_the_ids(spark):
    rows = [(1, ENGLISH), (2, ENGLISH), (2, OTHER), (None, OTHER), (None, "only here"), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [row.text for row in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([ENGLISH, OTHER, "only here", None, ""], key=str)


def test_a_rejected_text_takes_no_other_row_along(spark):
    rows = [(i % 3, f"{ENGLISH} {i}", "en") for i in range(9)] + [(1, None, "en"), (1, "123", None), (None, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.text for row in kept.collect()) == sorted(text for _, text, _ in rows[:9])


def test_sets_of_one_shingle_link_only_if_equal():
    """Two made-up sets whose 32-bit shingle is the same although their digests differ."""
    shingle = np.array([7], dtype=np.uint32).tobytes()
    table = pa.table({
        "set_id": [b"a", b"b"], "first_id": [1, 2], "copies": [1, 1], "shingles": [shingle, shingle],
        "nodes": [[5], [5]], "own_block": [0, 0], "node": [5, 5], "left": [0, 0], "right": [0, 0],
    })
    assert _links(table, 0.8).num_rows == 0
