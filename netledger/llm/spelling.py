"""Grouping spelling variants: words one letter apart, found through pairs of trie nodes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from ..session import output_path
from .pieces import slices_by_bytes
from .shingles import mix

#: Latin-1 letters (U+00C0 to U+00FF included) with A-Z in lower case; everything else becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: What a row of the node dictionary stands for: a whole word cut in two, or a word that skips a letter.
_WHOLE, _SKIPS, _SKIPS_IN_RUN = 0, 1, 2


def letter_runs(text: str) -> list[bytes]:
    """The words of a text in their order, as Latin-1 bytes."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: words of ``least_length`` letters or more that occur ``least_count`` times or more.

    A word is a longest run of letters A-Z, a-z and U+00C0 to U+00FF; A-Z are lower-cased. Whole texts
    are counted, slice by slice before they are shuffled. NULL and empty texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices_by_bytes(batches, "text", 8 << 20):
            found = Counter()
            for text in texts:
                found.update(letter_runs(text))
            kept = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= least_length]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                              pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def node_pairs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``owner, prefix, suffix, kind`` of all dictionary entries of some words (as UTF-32 code points).

    The number of a trie node is a 64-bit hash chained along its path, so all tasks number nodes alike.
    A word has an entry for each place between letters, with the nodes on both sides of it, and one for
    each letter, with the nodes on both sides of the letter. Skipping any letter of a run of
    equal ones leaves the same word, so only the first is :data:`_SKIPS`.
    """
    size = np.array([len(w) // 4 for w in words], np.int64)
    order = np.argsort(-size, kind="stable")
    letters = np.frombuffer(b"".join(words), "<u4").astype(np.uint64)
    first = np.cumsum(size) - size
    node_at = first + np.arange(len(words))  # a word has one node more than letters
    forward = np.zeros(len(letters) + len(words), np.uint64)
    backward = forward.copy()
    for i in range(int(size.max(initial=0))):
        longer = order[:np.searchsorted(-size[order], -i, side="left")]
        at, end = node_at[longer], node_at[longer] + size[longer]
        forward[at + i + 1] = mix(forward[at + i] * np.uint64(3) + letters[first[longer] + i] + np.uint64(1))
        backward[end - i - 1] = mix(backward[end - i] * np.uint64(5) + letters[first[longer] + size[longer] - i - 1] + np.uint64(1))
    of_node, of_letter = np.repeat(np.arange(len(words)), size + 1), np.repeat(np.arange(len(words)), size)
    node = np.arange(len(letters)) + of_letter
    in_run = np.r_[False, letters[1:] == letters[:-1]] & (np.arange(len(letters)) != first[of_letter]) if len(letters) else node
    return (np.r_[of_node, of_letter], np.r_[forward, forward[node]].view(np.int64),
            np.r_[backward, backward[node + 1]].view(np.int64),
            np.r_[np.full(len(of_node), _WHOLE), np.where(in_run, _SKIPS_IN_RUN, _SKIPS)].astype(np.int8))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 8192) for i in range(0, batch.num_rows, 8192)):
            owner, *columns = node_pairs([w.encode("utf-32-le") for w in part["word"].to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part["pos"].to_numpy()[owner], *columns)],
                                             ["pos", "prefix", "suffix", "kind"])


def _neighbours(pos: np.ndarray, kind: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with neighbours in some groups of entries: position, number of neighbours, best neighbour.

    Words that skip a letter between the same nodes differ in that letter; a whole word between the same
    nodes is one letter shorter. Rows come ordered by group and position, which is a word's rank.
    """
    none = np.int64(2 ** 62)

    def two_best(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = np.bincount(group[rows], minlength=group[-1] + 1)
        start = np.cumsum(n) - n
        held = np.r_[pos[rows], none, none]
        return n, np.where(n > 0, held[start], none), np.where(n > 1, held[np.minimum(start + 1, len(held) - 1)], none)

    skips = kind != _WHOLE
    n_skip, skip_1, skip_2 = two_best(np.flatnonzero(skips))
    n_first, first_1, _ = two_best(np.flatnonzero(kind == _SKIPS))
    n_whole, whole, _ = two_best(np.flatnonzero(~skips))
    other = np.where(skip_1[group] == pos, skip_2[group], skip_1[group])
    meets = kind == _SKIPS
    count = np.where(skips, n_skip[group] - 1 + np.where(meets, n_whole[group], 0), n_first[group])
    best = np.where(skips, np.minimum(other, np.where(meets, whole[group], none)), first_1[group])
    near = count > 0
    return pos[near], count[near], best[near]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours in entries that come sorted by their nodes; a group may go on in the next batch."""
    held: list[np.ndarray] | None = None

    def found(rows: list[np.ndarray]) -> pa.RecordBatch:
        pos, prefix, suffix, kind = rows
        starts = np.r_[True, (np.diff(prefix) != 0) | (np.diff(suffix) != 0)]
        columns = _neighbours(pos, kind, np.cumsum(starts) - 1)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["pos", "near", "best"])

    for batch in batches:
        rows = [batch[c].to_numpy() for c in ("pos", "prefix", "suffix", "kind")]
        if held is not None:
            rows = [np.r_[a, b] for a, b in zip(held, rows, strict=True)]
        if not len(rows[0]):
            continue
        open_from = np.flatnonzero((rows[1] != rows[1][-1]) | (rows[2] != rows[2][-1]))[-1:] + 1
        cut = int(open_from[0]) if len(open_from) else 0
        if cut:
            yield found([r[:cut] for r in rows])
        held = [r[cut:] for r in rows]
    if held is not None and len(held[0]):
        yield found(held)


def group_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """Every word's usual form, from distinct words and their counts ``word, n``.

    Two words are near if they differ by exactly one inserted, deleted or replaced code point. The form
    of a word is its near word of largest ``n`` (ties: smallest by code point) if that is at least
    ``dominance`` (2 or more) times its own; else NULL. ``root`` is where following forms ends, the word itself if it
    has none. Columns: ``word, form, root, n, n_near, form_n``.

    Words meet at pairs of nodes of the trie of their prefixes and the trie of their suffixes (see
    :func:`node_pairs`). At most one word for each letter of the alphabet meets at a pair, so groups stay
    small however common a word is. An empty table gives no rows; ``word`` must not be NULL.
    """
    spark = words.sparkSession
    folder = output_path(spark, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # A word's position ranks it: of several near words the best has the smallest one.
    ranked = stored(number_rows(stored(words.select("word", "n"), "counts"), [F.desc("n"), "word"]), "words")
    entries = ranked.select("pos", "word").mapInArrow(_entries, "pos long, prefix long, suffix long, kind byte")
    met = (entries.repartition("prefix", "suffix").sortWithinPartitions("prefix", "suffix", "pos")
           .mapInArrow(_near_words, "pos long, near long, best long")
           .groupBy("pos").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))
    best = ranked.select(F.col("pos").alias("best"), F.col("n").alias("best_n"))
    near = stored(ranked.select("pos", "n").join(met, "pos").join(best, "best")
                  .select("pos", "n_near", F.when(F.col("best_n") >= dominance * F.col("n"), F.col("best")).alias("form")), "near")

    # Each pass doubles the steps that a root stands for; counts grow at every step, so paths end soon.
    roots, step = near.filter("form IS NOT NULL").select("pos", F.col("form").alias("root")), 0
    while True:
        roots = stored(roots, f"roots-{step}")
        after = roots.select(F.col("pos").alias("root"), F.col("root").alias("next"))
        if roots.join(after, "root", "left_semi").isEmpty():
            break
        roots, step = roots.join(after, "root", "left").select("pos", F.coalesce("next", "root").alias("root")), step + 1

    def named(key: str, word: str, n: str) -> DataFrame:
        return ranked.select(F.col("pos").alias(key), F.col("word").alias(word), F.col("n").alias(n))

    linked = (near.join(roots.withColumnRenamed("root", "root_pos"), "pos", "left")
              .join(named("form", "form_word", "form_n"), "form", "left")
              .join(named("root_pos", "root_word", "_n"), "root_pos", "left")
              .select("pos", "n_near", "form_word", "form_n", "root_word"))
    return ranked.join(linked, "pos", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
