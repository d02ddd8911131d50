"""Sharding, archives, licence scans, quality scores and top-k search."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from netledger.llm.jobs import assign_shards
from netledger.llm.license_scan import PHRASES, scan_licenses, signature_rules
from netledger.llm.quality_classifier import AttentionModel, keep_quality, passage_features, score_quality
from netledger.llm.sharding import even_tree, shard_documents, with_new_region, with_shard
from netledger.llm.topk_search import top_k_search
from netledger.llm.warc import archive_records, read_warc, write_warc


def test_shards_and_slots(docs, texts):
    rows = shard_documents(docs, even_tree(5, 2, 2), rows_per_run=3).collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: len(t.encode()) + 8 for k, t in texts.items()}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_a_new_shard_only_takes_rows_and_shares_are_even(spark):
    tree = even_tree(24)
    ids = spark.range(48_000).withColumnRenamed("id", "doc_id")
    rows = with_shard(with_shard(ids, tree), with_new_region(tree, 24), out="grown").groupBy("shard", "grown").count().collect()
    assert all(r.grown in (r.shard, 24) for r in rows)
    sizes = [sum(r["count"] for r in rows if r.shard == s) for s in range(24)]
    assert min(sizes) > 1800 and max(sizes) < 2200


def test_growing_by_one_shard_gives_the_foretold_shards(spark, tmp_path):
    spark.range(3000).selectExpr("id doc_id", "'x' text").write.parquet(str(tmp_path / "documents.parquet"))
    placed = {n: {r.doc_id: (r.shard, r.grown_shard) for r in assign_shards(spark, str(tmp_path), n).collect()}
              for n in (5, 6, 24, 25, 28, 29)}
    for n in (5, 24, 28):
        assert all(placed[n + 1][k][0] == grown for k, (_, grown) in placed[n].items())
    for n in (24, 28):
        assert all(grown in (shard, n) for shard, grown in placed[n].values())


def test_archives_round_trip_with_revisits_and_pushed_filters(spark, tmp_path):
    pages = {i: h for i, h in enumerate([None, "", "short", "short", "é" * 80, "é" * 80, "z" * 500_000, "é" * 80])}
    df = spark.createDataFrame([(k, None if k == 1 else f"http://x/{k}\r\n", h) for k, h in pages.items()],
                               "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    write_warc(archive_records(df), path)
    rows = {int(r.record_id.rpartition(":")[2]): r for r in read_warc(spark, path).collect()}
    assert len(rows) == len(pages)
    for k, html in pages.items():
        data = (html or "").encode()
        again = k in (5, 7)
        assert rows[k].record_type == ("revisit" if again else "response")
        assert rows[k].refers_to == ("urn:page:4" if again else None)
        assert rows[k].payload_length == len(data) and (again or bytes(rows[k].payload) == data)
        assert rows[k].payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
    some = read_warc(spark, path, payload=False).filter("record_type = 'revisit'")
    assert {int(r.record_id.rpartition(":")[2]) for r in some.collect()} == {5, 7}
    assert read_warc(spark, path).filter("target_uri = 'http://x/4%0D%0A'").count() == 1


def test_plain_and_foreign_gzip_archives_are_read(spark, tmp_path):
    import gzip

    # Made-up records.
    record = (b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:%d>\r\nContent-Type: text/plain\r\n"
              b"Content-Length: %d\r\n\r\n%s\r\n\r\n")
    parts = [record % (kind, i, len(body), body) for i, (kind, body) in enumerate(
        [(b"warcinfo", b"software: test"), (b"resource", b"a\r\n\r\nb" * 3000), (b"resource", b"")])]
    (tmp_path / "a.warc").write_bytes(b"".join(parts))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    for name in ("a.warc", "b.warc.gz"):
        rows = read_warc(spark, str(tmp_path / name)).filter("record_type = 'resource'").orderBy("record_id").collect()
        assert [(r.record_id, bytes(r.payload)) for r in rows] == [("urn:1", b"a\r\n\r\nb" * 3000), ("urn:2", b"")]


def test_licence_phrases_and_rules(docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(rows) == len(texts)
    for key, text in texts.items():
        words = word.findall("".join(c.lower() if c.isascii() else c for c in text))
        at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        r = rows[key]
        assert (r.n_words, r.n_base) == (len(words), len(at))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert {label for _, label in at} <= set(r.labels.split(","))
    assert rows[150].labels == "gpl,gpl-3-or-later"


def test_contained_detections_are_suppressed(spark):
    df = spark.createDataFrame([(1, "Licensed under CC BY-NC 4.0."), (2, "GPL v2 or later; some BSD 3-clause code")],
                               "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in scan_licenses(df).collect()}
    assert labels == {1: "cc-by,cc-by-nc-4.0", 2: "bsd-3-clause,gpl-2-or-later"}
    assert len(signature_rules()) > 200


@pytest.fixture(scope="module")
def model():
    """Learns to tell shouting from plain sentences, both made up."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["sun", "river", "stone", "calm"], 300)) for _ in range(80)]
    texts = [t.upper() + "!!" if i % 2 else t for i, t in enumerate(texts)]
    x, counts = passage_features(texts)
    return AttentionModel.fit(x, counts, np.array([1.0, 0.0] * 40))


def test_quality_scores_cover_odd_rows(docs, texts, model):
    rows = score_quality(docs, model).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts) and all(0 <= r.score <= 1 for r in rows)
    kept = keep_quality(docs, model, threshold=0.0)
    assert kept.schema == docs.schema and kept.count() == len(texts)
    good, bad = model.score(["river stone calm sun " * 80, "RIVER STONE CALM!! " * 80])
    assert good > 0.9 and bad < 0.1


def test_top_k_equals_brute_force_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(11)
    vectors = {i: (rng.integers(-40, 40, 6) / 64).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[i] for i in range(60)}
    bad = [(900, None), (901, [None] * 6), (920, [float("nan")] * 6), (940, [float("inf")] + [0.0] * 5)]
    df = spark.createDataFrame([*vectors.items(), *bad], "vec_id long, embedding array<float>")
    found = top_k_search(df, F.col("vec_id") % 20 == 0, k=7, rows_per_index=100).collect()
    whole = {k: np.floor(np.float32(v).astype(float) * 64).astype(int) for k, v in vectors.items()}
    expected = set()
    for q in (k for k in whole if k % 20 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:7]
        expected |= {(q, i + 1, k, -s) for i, (s, k) in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert top_k_search(df.filter("vec_id < 3"), F.lit(True), k=7).count() == 6
    assert top_k_search(df.limit(0), F.lit(True)).count() == 0


def test_short_licence_identifiers(spark):
    # Made-up file headers.
    want = {"// SPDX-License-Identifier: Apache-2.0": "apache-2.0", "# SPDX-License-Identifier: MIT\nimport isc": "mit",
            "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
            "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)": "gpl-2-or-later,mit",
            "SPDX-License-Identifier: EUPL-1.2": "eupl-1.2", "SPDX-License-Identifier: LPPL-1.3c": "lppl-1.3",
            "under MPL-2.0": "mpl-2.0", "EPL-2.0": "epl-2.0", "uses Apache 2.0": "apache-2.0",
            "Apache/2.0.52 on a server at MIT": "", "SPDX-License-Identifier: PSF-2.0": "psf-2"}
    df = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(df).collect()} == dict(enumerate(want.values()))


def test_a_second_write_adds_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "<p>one</p>"), (2, "u", "<p>two</p>")], "page_id long, url string, html string")
    for page in (1, 2):
        write_warc(archive_records(pages.filter(f"page_id = {page}")), str(tmp_path))
    assert sorted(r.record_id for r in read_warc(spark, str(tmp_path)).collect()) == ["urn:page:1", "urn:page:2"]


def test_large_components_are_searched(spark):
    vectors = spark.createDataFrame([(1, [4e7, 1.0]), (2, [4e7, 2.0]), (3, [-4e7, 0.0])], "vec_id long, embedding array<double>")
    found = top_k_search(vectors, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 64 * 64 * (16 * 10 ** 14 + 2)), (3, -64 * 64 * 16 * 10 ** 14)]
