"""Small made-up documents with the odd rows every operator must handle."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, n long, score string"

TEXTS = [
    None, "", " ", "\n\t ", "a", "A", "Straße ÉTÉ été", "one two three", "ONE two  three",
    "MIT License, MIT license. apache license", "cc by cc by", "don't   we'll \n\n I'M  <|endoftext|> x  <|endoftext|>",
    "x" * 5000, "word " * 3000, "中文字" * 400, "gnu general public license version 3 or later",
    "the quick brown fox jumps over the lazy dog while seven wizards box with a tall pale knight at dawn",
    "the quick brown fox jumps over the lazy dog while seven wizards box with a tall pale knight at dusk",
    "The quick brown fox jumps over the lazy dog while seven wizards box with a tall pale knight at dawn",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Every text twice, with further columns whose names clash with those the operators compute."""
    rows = [(10 * i + k, t, None, "s", None, "clash", None, "clash") for i, t in enumerate(TEXTS) for k in (0, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts():
    return {10 * i + k: t or "" for i, t in enumerate(TEXTS) for k in (0, 1)}
