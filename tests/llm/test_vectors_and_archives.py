import gzip

import numpy as np
import pytest

from linkgraph import storage
from linkgraph.llm.arc_archive import convert_arc, parse_arc, parse_warc, read_warc
from linkgraph.llm.projection_search import KdTree, nearest_neighbours


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 16)) + 4 * rng.integers(0, 3, size=(600, 1))
    points[100:300] = points[100]  # a large group of copies
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points.astype(np.float32).astype(float))]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0), (1004, [1.0], 0)]
    table = spark.createDataFrame([*rows, *odd, (None, rows[0][1], 0)], "vec_id bigint, embedding array<float>, score int")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0")).toPandas()
    assert found.query_id.nunique() == 30
    hits = 0
    for query, own in found.groupby("query_id"):
        distances = np.sqrt(((points.astype(np.float32).astype(float) - np.array(rows[query][1])) ** 2).sum(axis=1))
        distances[query] = np.inf
        best = np.lexsort((np.arange(600), distances))[:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, distances[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.95 * 300
    assert nearest_neighbours(table.where("false"), table).count() == 0


def test_tree_gives_leaves_from_near_to_far():
    points = np.random.default_rng(2).normal(size=(500, 3))
    tree = KdTree(points, 10)
    assert sorted(np.concatenate(tree.leaves).tolist()) == list(range(500))
    bounds = list(tree.near(points[3]))
    assert [b for b, _ in bounds] == sorted(b for b, _ in bounds)
    for bound, leaf in bounds:
        assert ((points[tree.leaves[leaf]] - points[3]) ** 2).sum(axis=1).min() >= bound - 1e-9


def arc(version, records):
    """An archive made up for the tests."""
    about = b"%d 0 made\nfields\n" % version
    extra = b" - - - - -" if version == 2 else b""
    parts = [b"filedesc://x 0.0.0.0 20200102030405 text/plain%s %d\n%s" % (extra, len(about), about)]
    parts += [b"%s 192.0.2.1 %s text/html%s %d\n%s" % (url, date, extra, len(block), block) for url, date, block in records]
    return b"\n".join(parts) + b"\n"


def test_arc_versions_and_broken_files():
    records = [(b"http://a/", b"20200102030405", b"HTTP/1.1 200 OK\r\n\r\nx\n\nWARC/1.1\r\n\r\n"), (b"dns:a", b"2020", b"")]
    for version in (1, 2):
        for content in (arc(version, records), gzip.compress(arc(version, records))):
            assert [(r["url"], r["block"]) for r in parse_arc(content)] == [(u.decode(), b) for u, _, b in records]
    with pytest.raises(ValueError, match="cut short"):
        list(parse_arc(arc(1, records[:1])[:-5]))
    with pytest.raises(ValueError, match="filedesc"):
        list(parse_arc(b"http://a 1 2 3 0\n\n"))


def test_converted_archives(spark, tmp_path):
    body = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    page = "é\r\n\r\nWARC/1.1\r\n".encode() * 90
    records = [(b"http://%d/" % i, b"2020010203040%d" % i, body + page) for i in range(3)]
    records += [(b"http://small/", b"20200102030405", body + b"x"), (b"http://small2/", b"20200102030405", body + b"x")]
    old = tmp_path / "arc"
    old.mkdir()
    (old / "one.arc").write_bytes(arc(1, records[:2]))
    (old / "two.arc.gz").write_bytes(gzip.compress(arc(2, records[2:])))
    target = storage.new_work_dir(spark, "warc-test")
    convert_arc(spark, str(old), target)
    rows = {r.target_uri: r for r in read_warc(spark, target).collect()}
    assert {u: r.record_type for u, r in rows.items()} == {
        "http://0/": "revisit", "http://1/": "revisit", "http://2/": "response",
        "http://small/": "response", "http://small2/": "response",
    }
    latest = rows["http://2/"]
    assert bytes(latest.payload) == page and latest.date == "2020-01-02T03:04:02Z"
    assert rows["http://0/"].refers_to == latest.record_id and rows["http://0/"].payload_digest == latest.payload_digest
    with pytest.raises(ValueError, match="version"):
        list(parse_warc(b"no archive"))
