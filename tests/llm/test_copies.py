"""Exact groups, near duplicates and components against brute force."""

import random
from itertools import combinations

import pytest

from netledger.llm.components import connected_components
from netledger.llm.exact_dedup import LOWER, UPPER, drop_exact_copies, exact_groups
from netledger.llm.jaccard_join import near_duplicates

LOWERED = str.maketrans(UPPER, LOWER)


def expected_components(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for key, text in texts.items():
        w = text.translate(LOWERED).replace("\t", " ").replace("\n", " ").split(" ")
        w = [x for x in w if x]
        sets[key] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    label = {k: k for k in texts}

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            label[y] = x
    return {k: (len(sets[k]), root(k)) for k in texts}


def variants(seed: int) -> dict:
    """Made-up texts of 6 to 120 words, each with copies that change a few words."""
    rng, out = random.Random(seed), {}
    for length in (6, 9, 13, 16, 19, 22, 26, 28, 40, 70, 120):
        base = [f"w{rng.randrange(500)}" for _ in range(length)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.choice([0, -1, rng.randrange(length)])] = f"v{rng.randrange(50)}"
            out[len(out) * 3] = " ".join(copy + ["tail"] * rng.choice([0, 0, 1]))
    return out


def test_exact_groups_on_odd_rows(docs, texts):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_groups(docs, first_digit=2, growth=3).collect()}
    lowered = {k: t.translate(LOWERED) for k, t in texts.items()}
    groups = {t: [k for k in lowered if lowered[k] == t] for t in set(lowered.values())}
    assert found == {k: (max(groups[t]), len(groups[t])) for k, t in lowered.items()}
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_near_duplicates_on_odd_rows(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=4, percent=85).collect()}
    assert found == expected_components(texts, 4, 85)


@pytest.mark.parametrize("seed, words, percent", [(1, 4, 85), (2, 5, 80)])
def test_near_duplicates_of_all_sizes(spark, seed, words, percent):
    texts = variants(seed)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, words=words, percent=percent).collect()}
    assert found == expected_components(texts, words, percent)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_groups(none).count() == 0
    assert near_duplicates(none).count() == 0
