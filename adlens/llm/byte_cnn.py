"""Language identification with a small convolutional network over bytes.

A text is cut into windows of 256 bytes. Bytes are embedded, filters of several
widths slide over a window, the largest response of each filter is kept, and a
softmax layer turns the responses into language probabilities. A text's
probabilities are the mean over all its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_arrays import text_batches
from adlens.llm.training import Adam, sample_rows

WINDOW = 256
_EMBED = 4
_WIDTHS = (2, 3, 4)
_FILTERS = 12  # of each width
_SPAN = max(_WIDTHS)
_SLICE = 256  # windows convolved at a time


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as rows of bytes (zero-padded), the text of each, and the bytes each covers."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    each = np.maximum(1, -(-sizes // WINDOW))
    text = np.repeat(np.arange(len(texts)), each)
    data = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, each.tolist(), strict=True)), np.uint8)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    return data.reshape(-1, WINDOW), text, np.clip(sizes[text] - nth * WINDOW, 0, WINDOW)


@dataclass
class LanguageModel:
    """Network weights and the languages of its outputs."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def _columns(self, rows: np.ndarray) -> np.ndarray:
        """Embedded runs of ``_SPAN`` bytes at every position: ``(windows, positions, _SPAN * _EMBED)``."""
        e = self.weights["embed"][rows].reshape(len(rows), -1)
        runs = np.lib.stride_tricks.sliding_window_view(e, _SPAN * _EMBED, axis=1)[:, ::_EMBED]
        return np.ascontiguousarray(runs)

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = self._columns(rows)
        y = (x.reshape(-1, x.shape[2]) @ self.weights["filters"]).reshape(len(rows), x.shape[1], -1)
        return x, y, y.max(axis=1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(rows), _SLICE):
            top = np.maximum(self._pooled(rows[at : at + _SLICE])[2] + self.weights["shift"], 0)
            out.append(_softmax(top @ self.weights["dense"] + self.weights["bias"]))
        return np.concatenate(out)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        rows, text, size = windows(texts)
        p = self.probabilities(rows) * np.maximum(size, 1)[:, None]
        total = np.stack([np.bincount(text, p[:, k], len(texts)) for k in range(p.shape[1])], axis=1)
        return total / total.sum(axis=1, keepdims=True)

    def _gradients(self, rows: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x, response, peak = self._pooled(rows)
        top = np.maximum(peak + w["shift"], 0)
        d = _softmax(top @ w["dense"] + w["bias"])
        d[np.arange(len(y)), y] -= 1
        d /= len(y)
        back = (d @ w["dense"].T) * (top > 0)
        at = x[np.arange(len(rows))[:, None], response.argmax(axis=1)]  # the runs that gave the peaks
        filters = np.einsum("nf,nfe->ef", back, at) * _MASK
        # The same positions carry the gradient into the embedding.
        start = response.argmax(axis=1)
        code = rows[np.arange(len(rows))[:, None, None], start[:, :, None] + np.arange(_SPAN)]
        pull = back[:, :, None, None] * w["filters"].T.reshape(1, -1, _SPAN, _EMBED)
        embed = np.zeros_like(w["embed"])
        np.add.at(embed, code, pull)
        return {"filters": filters, "embed": embed, "shift": back.sum(axis=0), "dense": top.T @ d, "bias": d.sum(axis=0)}


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


# A filter narrower than the span has no weight beyond its width.
_MASK = np.repeat(
    np.arange(_SPAN * _EMBED)[:, None] // _EMBED < np.array(_WIDTHS)[None, :], _FILTERS, axis=1
).astype(np.float32)


def fit(texts: list[bytes], labels: list[str], steps: int = 1200, seed: int = 0) -> LanguageModel:
    """Learn from labelled texts. Each step draws texts, and of each any one of its windows."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    n = len(_WIDTHS) * _FILTERS
    draw = lambda a, b, scale: rng.normal(0, scale, (a, b)).astype(np.float32)
    model = LanguageModel(languages, {
        "embed": draw(256, _EMBED, 0.5), "filters": draw(_SPAN * _EMBED, n, 0.3) * _MASK, "shift": np.zeros(n, np.float32),
        "dense": draw(n, max(1, len(languages)), 0.2), "bias": np.zeros(max(1, len(languages)), np.float32),
    })
    if not texts:
        return model
    rows, text, _ = windows(texts)
    count = np.bincount(text)
    first, y = np.cumsum(count) - count, np.searchsorted(languages, labels)
    adam = Adam(model.weights, 0.01)
    for step in range(steps):
        adam.rate = 0.01 * (1 - step / steps)
        drawn = rng.integers(0, len(texts), 64)
        adam.update(model._gradients(rows[first[drawn] + rng.integers(0, count[drawn])], y[drawn]))
    return model


def fit_on_documents(docs: DataFrame, max_documents: int = 3000, seed: int = 0) -> LanguageModel:
    """Fit on at most ``max_documents`` rows of ``id, text, lang`` in a fixed random order of their ids.

    Rows without text or language are left out. Ids are chosen first, so no text is shuffled.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = sample_rows(known.select("id").distinct(), max_documents, seed)
    rows = known.join(F.broadcast(chosen), "id").select("id", "text", "lang").toPandas().sort_values("id")
    return fit([t.encode("utf-8", "surrogatepass") for t in rows["text"]], list(rows["lang"]), seed=seed)


def language(text: Column, model: LanguageModel, unknown: str = "und") -> Column:
    """Struct ``lang_pred, score`` for each whole text; ``unknown`` with score 0 if it is null or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            p = np.concatenate([model.predict(held) for _, _, held in text_batches(texts)])
            yield pd.DataFrame({"lang_pred": np.array(model.languages, object)[p.argmax(axis=1)], "score": p.max(axis=1)})

    found = run(text) if model.languages else F.struct(F.lit(unknown).alias("lang_pred"), F.lit(0.0).alias("score"))
    none = F.struct(F.lit(unknown).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(none)
