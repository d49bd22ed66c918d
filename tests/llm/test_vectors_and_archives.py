"""Vector operators against plain matrix products, and an exact round trip through archives."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from roomrate.llm import near_vectors, top_vectors, warc
from roomrate.session import scratch_path

SCHEMA = "vec_id long, embedding array<float>, label int, v string"


def made_up_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(k, rng.normal(size=16).tolist(), k % 3, "extra") for k in range(300)]
    for k in range(300, 420):
        near = np.array(rows[k % 20][1]) + rng.normal(scale=0.03, size=16) * (k % 5 > 0)
        rows.append((k, near.tolist(), rows[k % 20][2], "extra"))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(420 + k, v, 1, "extra") for k, v in enumerate(odd)] + [(430, rows[0][1], None, "extra")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def usable_rows(df, labelled: bool):
    rows = [r for r in df.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return [r for r in rows if not labelled or (r.label is not None and any(r.embedding))]


def test_top_matches_equal_a_full_ranking(spark):
    df = made_up_vectors(spark)
    kept = usable_rows(df, labelled=False)
    ids, x = np.array([r.vec_id for r in kept]), np.floor(np.array([r.embedding for r in kept]) * 64).astype(int)
    rows = top_vectors.whole_steps(df)
    found = top_vectors.top_matches(rows, rows.where("id % 20 = 0"), 7, block_rows=50).collect()
    expected = []
    for i in np.flatnonzero(ids % 20 == 0):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:7]
        expected += [(ids[i], rank, ids[j], score[j]) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_near_vectors_equal_all_pairs(spark):
    df = made_up_vectors(spark)
    kept = usable_rows(df, labelled=True)
    ids, label = np.array([r.vec_id for r in kept]), np.array([r.label for r in kept])
    x = np.array([r.embedding for r in kept])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    link = (x @ x.T >= 0.98) & (label[:, None] == label)
    group = ids.copy()
    for _ in ids:
        group = np.where(link, group, 10**9).min(axis=1)
    expected = {r.vec_id: (0, r.vec_id, True) for r in df.collect()}
    expected |= {int(i): (int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, link.sum(axis=1), group)}
    found = near_vectors.near_vector_groups(df, near_vectors.NearVectorRule(tables=16, bits=6, block_rows=8)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == expected


def test_empty_vector_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    rows = top_vectors.whole_steps(df)
    assert top_vectors.top_matches(rows, rows, 3).count() == 0
    assert near_vectors.near_vector_groups(df).count() == 0


def test_archives_give_back_every_page(spark):
    pages = [(k, f"http://site/{k}", f"<html>{'word ' * (k % 40)}page {k % 25}</html>" * 3) for k in range(200)]
    pages += [(200, None, None), (201, "http://site/\r\nX: y", ""), (202, "u", "\0\r\n\r\nWARC/1.1 é" * 20)]
    path = scratch_path(spark, "test-archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    first = {}
    for page, _, html in pages:
        body = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        original = first.setdefault(body, page) if len(body) >= 100 else page
        assert found[page].record_type == ("response" if original == page else "revisit")
        assert found[page].refers_to == (None if original == page else original)
        assert original != page or found[page].payload == body
    assert len(found) == len(pages)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect()]
    assert all(int.from_bytes(f[:4], "little") == warc.DICTIONARY_FRAME for f in files)
    heads = [head for f in files for head, _ in warc.read_records(f)]
    required = {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"}
    assert len(heads) == len(pages) and all(required <= head.keys() for head in heads)
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", head["WARC-Date"]) for head in heads)
    assert all(head["Content-Type"] == "text/html" for head in heads if head["WARC-Type"] == "response")
