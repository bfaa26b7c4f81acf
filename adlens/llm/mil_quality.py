"""Document quality by attention over passages (multiple-instance learning).

Only documents have labels, and one bad passage can decide a document. Each passage
of a text is encoded, a gated attention layer (Ilse et al., "Attention-based Deep
Multiple Instance Learning", 2018) learns which passages matter, and the weighted
passage representation is scored.

A passage is 64 consecutive words; it enters the encoder as the square roots of its
byte-pair shares, hashed to 512 numbers, and the share of its words that repeat an
earlier one. Passages cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_arrays import TextBatch, first_of_each, marked, text_batches
from adlens.llm.training import Adam, sample_rows

PASSAGE_WORDS = 64
FEATURES = 512
_PAIR = np.random.default_rng(7).integers(0, FEATURES, 1 << 16, dtype=np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Passage features, and the first passage of each text. A text without words is one passage of zeros."""
    b = TextBatch(texts)
    each = np.maximum(1, -(-b.n_words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(each)])
    text = np.repeat(np.arange(b.n), b.n_words)
    nth = np.arange(len(b.starts)) - b.word_offsets[text]
    of_word = first[text] + nth // PASSAGE_WORDS
    # Bytes between two words belong to the earlier one, so punctuation and spacing count.
    of_byte = np.repeat(of_word, np.diff(np.append(b.starts, len(b.data))))
    data = b.data[b.starts[0] if len(b.starts) else len(b.data):]
    pair = _PAIR[(data[:-1].astype(np.int32) << 8) | data[1:]]
    counts = np.bincount(of_byte[:-1] * FEATURES + pair, minlength=first[-1] * FEATURES)[: first[-1] * FEATURES]
    x = counts.reshape(-1, FEATURES).astype(np.float32)
    x = np.sqrt(x / np.maximum(1, x.sum(axis=1, keepdims=True)))
    again = of_word[~first_of_each(marked(b.word_hashes(lower=True), of_word))]
    share = np.bincount(again, minlength=first[-1]) / np.maximum(1, np.bincount(of_word, minlength=first[-1]))
    return np.column_stack([x, share.astype(np.float32)]), first


@dataclass
class QualityModel:
    """Weights of the encoder, the attention and the score."""

    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        e = (t * g) @ w["attend"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        a = np.exp(e - np.maximum.reduceat(e, first[:-1])[bag])
        a /= np.add.reduceat(a, first[:-1])[bag]
        z = np.add.reduceat(h * a[:, None], first[:-1])
        return {"h": h, "t": t, "g": g, "a": a, "bag": bag, "z": z, "p": _sigmoid(z @ w["score"] + w["bias"])}

    def predict(self, texts: list[bytes]) -> np.ndarray:
        return self._forward(*passages(texts))["p"]

    def _gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, first)
        h, t, g, a, bag = (f[k] for k in ("h", "t", "g", "a", "bag"))
        d = (f["p"] - y) / len(y)
        dz = d[:, None] * w["score"]
        pull = (h * dz[bag]).sum(axis=1)
        de = a * (pull - np.add.reduceat(a * pull, first[:-1])[bag])
        dt = de[:, None] * w["attend"] * g * (1 - t * t)
        dg = de[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz[bag] + dt @ w["value"].T + dg @ w["gate"].T) * (1 - h * h)
        return {
            "encode": x.T @ dh, "shift": dh.sum(axis=0), "value": h.T @ dt, "gate": h.T @ dg,
            "attend": (t * g).T @ de, "score": f["z"].T @ d, "bias": d.sum(keepdims=True),
        }


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 1800, seed: int = 0) -> QualityModel:
    """Learn from labelled texts (label 1: good). With labels of one kind only, every score leans to it."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    model = QualityModel({
        "encode": 4 * draw(FEATURES + 1, 24), "shift": np.zeros(24, np.float32), "value": draw(24, 16),
        "gate": draw(24, 16), "attend": draw(16), "score": draw(24), "bias": np.zeros(1, np.float32),
    })
    if not texts:
        return model
    bags = []
    for at in range(0, len(texts), 64):
        bags.append((*passages(texts[at : at + 64]), labels[at : at + 64].astype(np.float32)))
    adam = Adam(model.weights, 0.01)
    for step in range(steps):
        adam.rate = 0.01 * (1 - step / steps)
        adam.update(model._gradients(*bags[rng.integers(len(bags))]))
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_documents: int = 3000, seed: int = 0) -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents, taken in a fixed random order of their ids.

    ``docs`` has ``id, text``; ``labels`` has ``id, label`` (0 or 1; nulls are left
    out, and of several labels of an id the smallest counts). Only the chosen ids meet the texts, so no text is shuffled.
    """
    chosen = sample_rows(labels.where("label IS NOT NULL").groupBy("id").agg(F.min("label").alias("label")), max_documents, seed)
    rows = docs.join(F.broadcast(chosen), "id").select("id", "text", "label").toPandas().sort_values("id")
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in rows["text"]]
    order = np.random.default_rng(seed).permutation(len(texts))
    return fit([texts[i] for i in order], rows["label"].to_numpy()[order], seed=seed)


def quality(text: Column, model: QualityModel) -> Column:
    """Probability of label 1 for each whole text. Null and empty texts are scored as one empty passage."""

    @F.pandas_udf("double")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(np.concatenate([model.predict(held) for _, _, held in text_batches(texts)]).astype(float))

    return run(text)
