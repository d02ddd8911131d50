"""Source mixing, spelling variants and the trie of conversation prefixes against brute-force versions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from netledger.llm.mixing import in_mix_order, mix_sources
from netledger.llm.prefix_trie import prefix_trie
from netledger.llm.spelling import count_words, group_variants


def test_sources_come_near_their_targets(spark):
    # Made-up documents: a hot source, a small one that runs dry, and rows without a source or text.
    rnd = random.Random(2)
    rows = [(i, " ".join("w" * rnd.randrange(1, 40)), rnd.choice("aaaab")) for i in range(600)]
    rows += [(i, "one two  three\n", None) for i in range(600, 640)] + [(700, None, "a"), (701, "", "z")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, size string")
    found = mix_sources(docs, (3.0, 1.0, 2.0), share=1.5, repeats=2, rows_per_run=5)
    got = {r.doc_id: r for r in found.collect()}
    words = {i: len((t or "").split()) for i, t, _ in rows}
    total = defaultdict(int)
    for i, _, source in rows:
        total[source] += words[i]
    assert sum({s: got[i].target for i, _, s in rows}.values()) == pytest.approx(1.5 * sum(total.values()))
    for source in total:
        own = [got[i] for i, _, s in rows if s == source]
        assert {r.source_size for r in own} == {total[source]}
        assert own[0].target <= 2 * total[source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert all(r.size == words[i] and r.taken in (0, r.size, 2 * r.size) for i, r in got.items())
    copies = Counter(r.doc_id for r in in_mix_order(found).collect())
    assert {i: n * words[i] for i, n in copies.items()} == {i: r.taken for i, r in got.items() if r.taken}


def test_mixing_an_empty_table(spark, docs):
    assert mix_sources(docs.filter("false")).count() == 0


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    rnd = random.Random(4)
    words = {"".join(rnd.choices("aabé", k=rnd.randrange(1, 6))): rnd.randrange(1, 60) for _ in range(250)}
    found = group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    form = {}
    for w, n in words.items():
        near = [v for v in words if _near(v, w)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form[w] = (best if best and words[best] >= 2 * n else None, len(near))
    assert len(found) == len(words)
    for r in found:
        root = r.word
        while form[root][0]:
            root = form[root][0]
        best = form[r.word][0]
        assert tuple(r) == (r.word, best, root, words[r.word], form[r.word][1], words.get(best))


def test_words_are_runs_of_latin_letters(spark):
    texts = [("Straße, STRASSE! straße",), ("xstraße中straße É é",), (None,), ("",)]
    found = count_words(spark.createDataFrame(texts, "text string"), least_length=1, least_count=1)
    assert dict(map(tuple, found.collect())) == {"straße": 3, "strasse": 1, "xstraße": 1, "É": 1, "é": 1}


def test_no_words_no_variants(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def _brute_trie(talks: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[talks[c][:d]].append(c)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = sum(saved[q] for q in children[p]) + ((len(members[p]) - 1) * len(p[-1][1].split()) if p else 0)
        if p:
            children[p[:-1]].append(p)
    ends = {p: ",".join(str(c) for c in m if talks[c] == p) for p, m in members.items()}
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


def test_prefix_trie_equals_brute_force(spark):
    # Made-up conversations: short ones that share beginnings, many equal ones, and some of 70 turns.
    rnd = random.Random(6)
    talks = {c: tuple((rnd.choice("ua"), rnd.choice(["hi", "a b  c", ""])) for _ in range(rnd.randrange(1, 6))) for c in range(80)}
    talks |= {c: (("u", "same words"), ("a", "here")) for c in range(100, 160)}
    long = tuple(("u", f"turn {i % 7}") for i in range(70))
    talks |= {200: long, 201: long[:65] + (("a", "other end"),), 202: long}
    rows = [(c, t or None, role, text or None, "clash") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    silent = spark.createDataFrame([(7,), (-3,), (900,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, words string"), silent)
    got = sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())
    assert got == _brute_trie(talks | {-3: (), 900: ()})


def test_trie_of_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
