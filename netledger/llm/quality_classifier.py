"""A quality classifier that reads whole documents: attention-based multiple-instance learning."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import slices_by_bytes

PASSAGE_BYTES = 1500

#: Characters told apart one by one besides letter case, digits and white space.
_MARKS = b".,;:!?#*%&$|-\"'()/=<>_@+~^[]{}\\`"
_FINE = np.full(256, 63, np.uint8)  # bytes of non-ASCII letters
_FINE[:32] = 62
for _i, _group in enumerate([b" ", b"\n", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                             *[bytes([_c]) for _c in b"abcdefghijklmnopqrstuvwxyz"]]):
    _FINE[list(_group)] = _i
for _i, _mark in enumerate(_MARKS):
    _FINE[_mark] = 30 + _i % 32
#: Coarser kinds for pairs of neighbours: letters are one kind, frequent marks keep their own.
_COARSE = np.array([0, 1, 2, 3, *[4] * 26, *range(5, 15), *[14] * 22, 15, 15], np.uint8)[_FINE]
N_FEATURES = 64 + 256 + 2


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and the number of passages of each text (at least one).

    A passage is described by its shares of characters and of pairs of neighbouring character
    kinds, its length, and how far it compresses, which shows repetition.
    """
    raw = [t.encode() for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    parts = [r[i * PASSAGE_BYTES:(i + 1) * PASSAGE_BYTES] for r, n in zip(raw, passages, strict=True) for i in range(n)]
    out = [_describe(parts[i:i + 256]) for i in range(0, len(parts), 256)]
    return np.vstack(out) if out else np.empty((0, N_FEATURES), np.float32), passages


def _describe(parts: list[bytes]) -> np.ndarray:
    """Feature rows of some passages; its arrays take about 20 bytes for each byte of text."""
    length = np.array([len(p) for p in parts], np.int64)
    data = np.frombuffer(b"".join(parts), np.uint8)
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), length)
    single = np.bincount(owner * 64 + _FINE[data], minlength=64 * len(parts)).reshape(-1, 64)
    kind = _COARSE[data]
    inside = owner[1:] == owner[:-1]
    pairs = np.bincount((owner[1:] * 256 + (kind[:-1] * 16 + kind[1:]))[inside], minlength=256 * len(parts)).reshape(-1, 256)
    packed = np.array([len(zlib.compress(p, 1)) for p in parts]) / (length + 20.0)
    shares = np.sqrt(np.hstack([single, pairs]) / np.maximum(length, 1)[:, None])
    return np.hstack([shares, np.log1p(length)[:, None] / 8, packed[:, None]]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention over a document's passages, and a logistic output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        starts, doc = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
        h = np.tanh(x @ w["encode"] + w["bias"])
        value, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        energy = (value * gate) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[doc])
        share = energy / np.add.reduceat(energy, starts)[doc]
        pooled = np.add.reduceat(share[:, None] * h, starts)
        return {"starts": starts, "doc": doc, "h": h, "value": value, "gate": gate, "share": share,
                "pooled": pooled, "score": _sigmoid(pooled @ w["out"] + w["out_bias"])}

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        x, counts = passage_features(texts)
        return self._forward((x - self.mean) * self.scale, counts)["score"]

    def _gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, counts)
        error = (f["score"] - labels) / len(labels)
        pull = (error[:, None] * w["out"])[f["doc"]]
        worth = (pull * f["h"]).sum(axis=1)
        energy = f["share"] * (worth - np.add.reduceat(f["share"] * worth, f["starts"])[f["doc"]])
        both = energy[:, None] * w["attend"]
        value = both * f["gate"] * (1 - f["value"] ** 2)
        gate = both * f["value"] * f["gate"] * (1 - f["gate"])
        h = (f["share"][:, None] * pull + value @ w["value"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ h, "bias": h.sum(axis=0), "value": f["h"].T @ value, "gate": f["h"].T @ gate,
                "attend": (f["value"] * f["gate"]).T @ energy, "out": f["pooled"].T @ error, "out_bias": error.sum()}

    @staticmethod
    def constant(score: float) -> AttentionModel:
        """A model that gives every text the same score."""
        score = min(max(score, 1e-6), 1 - 1e-6)
        shapes = {"encode": (N_FEATURES, 1), "bias": (1,), "value": (1, 1), "gate": (1, 1), "attend": (1,), "out": (1,)}
        weights = {k: np.zeros(s) for k, s in shapes.items()} | {"out_bias": np.array(np.log(score / (1 - score)))}
        return AttentionModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), weights)

    @staticmethod
    def fit(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 25,
            batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
        """Learn from passages ``x`` of documents with ``counts`` passages and 0/1 ``labels`` (Adam)."""
        rng = np.random.default_rng(seed)
        mean, scale = x.mean(axis=0), 1 / (x.std(axis=0) + 0.02)
        shapes = {"encode": (x.shape[1], hidden), "bias": (hidden,), "value": (hidden, 8), "gate": (hidden, 8),
                  "attend": (8,), "out": (hidden,), "out_bias": ()}
        weights = {k: np.asarray(rng.normal(0, 1 / np.sqrt(s[0] if s else 1), s) * (len(s) > 0), np.float64)
                   for k, s in shapes.items()}
        model = AttentionModel(mean, scale, weights)
        x, starts = (x - mean) * scale, np.cumsum(counts) - counts
        first, second, step = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
        for _ in range(epochs):
            order = rng.permutation(len(counts))
            for i in range(0, len(order), batch):
                docs = order[i:i + batch]
                rows = np.concatenate([np.arange(starts[d], starts[d] + counts[d]) for d in docs])
                step += 1
                for k, g in model._gradients(x[rows], counts[docs], labels[docs]).items():
                    g = g + decay * weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    weights[k] = weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return model


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: a fifth of all, by the CRC-32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_documents: int = 4000,
                        max_bytes: int = 200_000) -> AttentionModel:
    """Fit the classifier on at most ``max_documents`` labelled documents that are not held out.

    The sample is drawn by a hash of the id. Documents over ``max_bytes`` are left out of the
    sample, which bounds what reaches the driver; they are scored like any other. NULL labels are
    ignored. Where the sample holds one kind of label only, or none, there is nothing to learn: every
    document then gets that label's score, or 0.5.
    """
    chosen = (labels.filter(F.col(label_col).isNotNull() & ~held_out(id_col))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id")).limit(max_documents))
    sample = (docs.filter(F.coalesce(F.octet_length(text_col), F.lit(0)) <= max_bytes)
              .join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
              .select(F.col(text_col).alias("text"), F.col("_label").alias("label")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices_by_bytes(batches, "text"):
            x, counts = passage_features(texts)
            parts = np.split(x.astype(np.float16), np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([rows["label"], pa.array([p.tobytes() for p in parts], pa.binary())],
                                             ["label", "passages"])

    found = sample.mapInArrow(encode, "label double, passages binary").collect()
    y = np.array([r["label"] for r in found])
    if len(set(y.tolist())) < 2:
        return AttentionModel.constant(y[0] if len(y) else 0.5)
    passages = [np.frombuffer(r["passages"], np.float16).reshape(-1, N_FEATURES) for r in found]
    return AttentionModel.fit(np.vstack(passages).astype(np.float32), np.array([len(p) for p in passages]), y)


def score_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row, from all passages of its whole text.

    A NULL or empty text is one empty passage and gets a score like any other; repeated rows get
    equal scores, and an empty table gives no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices_by_bytes(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(model.score(texts), pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def keep_quality(docs: DataFrame, model: AttentionModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns.

    Rows are judged where they are read and none is moved; only texts go to Python. NULL and empty
    texts are scored too.
    """
    @F.pandas_udf("boolean")
    def good(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = pa.RecordBatch.from_pandas(pd.DataFrame({"text": batch}), pa.schema([("text", pa.string())]), False)
            scores = [model.score(part) for _, part in slices_by_bytes([rows], "text")]
            yield pd.Series(np.concatenate([np.empty(0), *scores]) >= threshold)

    return docs.filter(good(F.col(text_col)))
