"""The manifest against a hash tree that plain Python builds over the same rows."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkgraph.llm import dataset_manifest
from linkgraph.llm.dataset_manifest import build_manifest, folded_root, leaf_digest, siblings

SCHEMA = "doc_id bigint, text string, lang string, leaf int, position string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The top of a hash tree and the siblings of each leaf, as (left, right) pairs."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for i, pair in enumerate(pairs):
            for leaf in below[2 * i]:
                paths[leaf].append(("", pair[1] if len(pair) == 2 else ""))
            for leaf in below[2 * i + 1] if len(pair) == 2 else []:
                paths[leaf].append((pair[0], ""))
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
        nodes = [sha(*pair) for pair in pairs]
    return nodes[0], paths


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        leaf = sha(written(doc_id), written(lang), written(text))
        groups[lang].append((doc_id is not None, doc_id or 0, leaf))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in langs}
    root, further = tree([trees[lang][0] for lang in langs])
    found = []
    for lang, above in zip(langs, further, strict=True):
        subroot, paths = trees[lang]
        for (known, doc_id, leaf), path in zip(sorted(groups[lang]), paths, strict=True):
            found.append((doc_id if known else None, leaf, subroot, root, "".join(a + b for a, b in path + above)))
    return sorted(found, key=repr)


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return build_manifest(docs, leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")), keep=("text",))


@pytest.mark.parametrize("levels", [2, 6])
def test_manifest_equals_a_plain_hash_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(dataset_manifest, "LEVELS", levels)
    rows = [(i * 7 % 101 - 30, f"text {i}", "en", 1, "p", "r") for i in range(101)]
    rows += [(i, "é" * i, "", 1, None, "r") for i in range(5)] + [(9, "alone", "zz", 1, None, None)]
    rows += [(None, None, None, None, None, None)] * 3 + [(4, "long " * 100_000, None, 1, "p", "r")]
    found = manifest(spark, rows).withColumn("proof", siblings(F.col("path")))
    found = found.withColumn("folded", folded_root(F.col("leaf"), F.col("path"))).collect()
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found], key=repr) == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [(i, f"text {i}", "en", 1, "p", "r") for i in range(6)]
    changed = leaf_digest(F.col("doc_id"), F.lit("en"), F.concat("text", F.lit("!")))
    found = manifest(spark, rows).select("root", folded_root(changed, F.col("path")).alias("folded"))
    assert all(r.root != r.folded for r in found.collect())


def test_single_row_and_empty_table(spark):
    (row,) = manifest(spark, [(1, "a", "en", 1, "p", "r")]).collect()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert manifest(spark, []).collect() == []
