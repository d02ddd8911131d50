"""The quality classifier: what it learns, what it does without labels, and odd tables."""

import pytest

from netledger.llm.quality_classifier import held_out, keep_quality, score_quality, train_quality_model


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up documents: plain sentences labelled 1, runs of marks labelled 0."""
    return spark.range(400).selectExpr(
        "id doc_id", "if(id % 2 = 0, repeat('A plain sentence of words. ', 1 + id % 9), repeat('$$ >> 77 ## ', 1 + id % 9)) text",
        "'clash' label", "'clash' score", "int(id % 2 = 0) quality")


def test_held_out_documents_are_told_apart(marked):
    docs = marked.drop("quality")
    model = train_quality_model(docs, marked.select("doc_id", "quality"))
    scored = {r.doc_id: r.score for r in score_quality(docs.filter(held_out()), model).collect()}
    assert len(scored) > 40 and all((s >= 0.5) == (i % 2 == 0) for i, s in scored.items())
    assert {r.doc_id % 2 for r in keep_quality(docs, model, 0.5).collect()} == {0}
    assert keep_quality(docs, model, 0.5).columns == docs.columns


def test_without_anything_to_learn_scores_are_constant(spark, marked, docs):
    labels = marked.select("doc_id", "quality")
    for few, score in ((labels.filter("false"), 0.5), (labels.filter("quality = 1"), 1.0)):
        model = train_quality_model(marked, few)
        assert {round(r.score, 3) for r in score_quality(docs, model).collect()} == {score}
    none = docs.filter("false")
    assert keep_quality(none, train_quality_model(none, labels)).count() == 0
