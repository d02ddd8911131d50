"""The jobs over whole tables, and the pipeline, against plain Python."""

import hashlib
import os
import random
import zlib
from itertools import combinations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from netledger.llm import jobs
from netledger.llm.exact_dedup import LOWER, UPPER

LOWERED = str.maketrans(UPPER, LOWER)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def everything(texts):
    """The odd rows, and a made-up text of 3 MB that occurs twice in different case."""
    rng = random.Random(5)
    long_text = " ".join(f"{rng.choice(('word', 'mot', 'Wort'))}{rng.randrange(9000)}" for _ in range(340_000))
    return {**texts, 5001: long_text, 5002: long_text.upper()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, docs, everything):
    folder = tmp_path_factory.mktemp("tables")
    more = spark.createDataFrame([(k, everything[k], None, None, None, None, None, None) for k in (5001, 5002)], docs.schema)
    docs.union(more).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_token_counts(spark, tables, everything):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.count_document_tokens(spark, tables).collect()}
    for key, text in everything.items():
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert found.pop(key) == (len(text.encode()), n, n > 2048)
    assert not found


def test_exact_copies(spark, tables, everything):
    lowered = {k: t.translate(LOWERED) for k, t in everything.items()}
    last = {t: k for k, t in sorted(lowered.items())}
    found = {r.doc_id: (r.keep_id, r.kept, r.text_sha256) for r in jobs.exact_copies(spark, tables).collect()}
    assert found == {k: (last[t], last[t] == k, sha256(t.encode())) for k, t in lowered.items()}


def test_shards(spark, tables, everything):
    rows = jobs.assign_shards(spark, tables).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        k: (len(t.encode()) + 8, zlib.crc32(t.encode())) for k, t in everything.items()}
    assert all(0 <= r.shard < 24 and r.grown_shard in (r.shard, 24) for r in rows)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_byte_bpe_round_trip(spark, tables, everything):
    found = {r.doc_id: r.decoded_sha256 for r in jobs.byte_bpe_round_trip(spark, tables).collect()}
    assert found == {k: sha256(t.encode()) for k, t in everything.items()}


def test_packing_covers_every_document(spark, tables, everything):
    pieces = {}
    for r in jobs.pack_all_documents(spark, tables).collect():
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    assert pieces.keys() == everything.keys()
    for found in pieces.values():
        found.sort()
        assert [p[0] for p in found] == list(range(len(found)))
        assert [p[1] for p in found] == [sum(q[2] for q in found[:i]) for i in range(len(found))]


def test_archived_pages(spark, tmp_path):
    # Made-up pages, many of which repeat.
    rng = random.Random(3)
    pages = {i * 7 % 301: rng.choice([None, "", "é" * rng.randrange(45, 55), "x" * rng.randrange(95, 105)]) for i in range(301)}
    spark.createDataFrame([(k, None, h, "clash") for k, h in pages.items()], "page_id long, url string, html string, record_id string"
                          ).repartition(5).write.parquet(str(tmp_path / "pages.parquet"))
    data = {k: (h or "").encode() for k, h in pages.items()}
    first = {d: k for k, d in sorted(data.items(), reverse=True)}
    want = {k: (len(d), sha256(d), *(("revisit", first[d]) if len(d) >= 100 and first[d] != k else ("response", None)))
            for k, d in data.items()}
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
             for r in jobs.archive_pages(spark, str(tmp_path), str(tmp_path / "archive")).collect()}
    assert found == want


def test_quality_of_held_out_documents(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = {r.doc_id: r for r in jobs.score_document_quality(spark, path).collect()}
    assert len(rows) == spark.read.parquet(f"{path}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) and 0 <= r.score <= 1 for k, r in rows.items())
    judged = [rows[r.doc_id].predicted == r.quality for r in spark.read.parquet(f"{path}/labels.parquet").collect()
              if r.doc_id in rows and rows[r.doc_id].held_out and r.quality is not None]
    assert len(judged) > 30 and sum(judged) >= 0.95 * len(judged)


def test_pipeline_stages_keep_what_they_should(spark, data_root, tmp_path):
    path = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, kept = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, path).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == columns
        kept.append({r.doc_id: (r.text or "").translate(LOWERED) for r in docs.collect()})
    good, single, apart = kept
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    assert sum(labels.get(k) == 0 for k in good) <= 0.05 * len(good)
    assert len(single) == len(set(single.values())) and set(single.values()) == set(good.values())

    def shingles(text: str) -> set:
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(t) for k, t in single.items()}
    near = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    assert not any(a in apart and b in apart for a, b in near)
    assert set(single) - set(apart) <= {k for pair in near for k in pair}
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(apart)


def test_pipeline_on_empty_tables(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
