"""Token counts, byte-level BPE and packing against the tokenizer libraries on whole texts."""

import base64
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from netledger.llm.byte_bpe import decode_documents, encode_documents
from netledger.llm.packing import Capacity, _encoder, best_fit, pack_documents
from netledger.llm.pieces import BYTE_BPE_PATTERN, tokenizer_file
from netledger.llm.token_counts import token_counts


def test_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs).collect()}
    assert found == {k: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for k, t in texts.items()}


def test_byte_bpe_equals_the_library_and_decodes_back(docs, texts):
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_documents(encode_documents(docs)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def _packing_encoder():
    return _encoder(tokenizer_file("byte_bpe_50k.tiktoken"), (("<|endoftext|>", 50256),))


def test_packing_places_every_token_once(docs, texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = pack_documents(docs, capacity=Capacity(tokens=256, attention=256 ** 2)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        own = sorted(pieces[key], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 256)))
        assert all(r.length == 256 for r in own[1:])
        start = 0
        for r in own:
            part = np.array(ids[start:start + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32) == (start, zlib.crc32(part))
            start += r.length
        assert start == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


def test_packing_encodes_any_white_space_like_the_library():
    # Made-up texts of words, white space and a special string in any order.
    rnd = random.Random(8)
    library, encode = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), _packing_encoder()
    for _ in range(3000):
        text = "".join(rnd.choices([" ", "\n", "\t", "\u3000", "\x1f", "\u00a0", "word", "It's", "7", "?!", "<|endoftext|>"],
                                   k=rnd.randrange(12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_keeps_no_memory_of_the_words_it_has_encoded():
    encode = _packing_encoder()
    tracemalloc.start()
    try:
        for start in range(0, 300_000, 10_000):
            encode(" ".join(f"w{i:x}" for i in range(start, start + 10_000)))
        assert tracemalloc.get_traced_memory()[0] < 5e6
    finally:
        tracemalloc.stop()


def test_packing_fills_gaps_of_long_documents_stored_apart_from_short_ones(spark):
    # Made-up texts: 300 of about 600 tokens in the first files, then 300 of about 400.
    docs = spark.range(600, numPartitions=6).selectExpr("id doc_id", "repeat(' word', if(id < 300, 600, 400)) text")
    rows = pack_documents(docs, keep_ids=True).collect()
    assert len(rows) == 600 and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    assert len({r.sequence_id for r in rows}) == 300


def test_pipeline_output_holds_the_tokens(spark, docs, texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = defaultdict(bytes)
    for r in sorted(corpus_pipeline.pack(spark, docs, "").collect(), key=lambda r: r.piece):
        ids[r.doc_id] += r.ids
    assert {k: np.frombuffer(v, "<u4").tolist() for k, v in ids.items()} == {
        k: [*library.encode(t, add_special_tokens=False).ids, 2] for k, t in texts.items()}


def test_pipeline_limits_the_documents_of_a_sequence(spark):
    docs = spark.range(200).selectExpr("id doc_id", "'a' text")
    sizes = corpus_pipeline.pack(spark, docs, "").groupBy("sequence_id").count().collect()
    assert sorted(r["count"] for r in sizes) == [8, 64, 64, 64]


@pytest.mark.parametrize("capacity", [Capacity(100, 100, 10_000), Capacity(100, 3, 10_000), Capacity(100, 100, 3000)])
def test_best_fit_respects_every_capacity_and_wastes_little(capacity):
    lengths = np.random.default_rng(3).integers(1, 50, 3000)
    bins = best_fit(lengths, capacity)
    tokens, documents, attention = np.bincount(bins, lengths), np.bincount(bins), np.bincount(bins, lengths ** 2)
    assert tokens.max() <= capacity.tokens and documents.max() <= capacity.documents
    assert attention.max() <= capacity.attention
    bound = max(lengths.sum() / capacity.tokens, len(lengths) / capacity.documents, (lengths ** 2).sum() / capacity.attention)
    assert len(tokens) <= 1.15 * bound + 1
