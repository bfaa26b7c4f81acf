"""Encoding and decoding text with a byte-pair vocabulary that marks word ends.

A word starts as its bytes. As long as two neighbours can be merged, the pair with the
lowest rank is, and of equal ranks the leftmost. A segment tree over the pairs holds
``rank, position`` as one number, so its root names the next merge. A merge changes the
keys of three pairs, each on one path from a leaf to the root: a word of n bytes takes
n log n steps even if it is a whole text without a space. Short words have their trees
side by side in one array and advance together, a merge at a time.

Text is prepared (normalised and cut into words) by the tokenizer file's own rules. For
Latin letters this module applies them itself, which is several times faster than the
library. Words do not depend on the blanks around them, so each different stretch
between blanks is encoded once and remembered, up to a bound.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

_REMEMBERED = 400_000  # stretches of text, and words
_TOGETHER = 1 << 20  # characters of text whose new words are encoded together
_SIZES = (8, 16, 32, 64)  # leaves of the trees side by side; longer words have a tree of their own
_SLICE = 4096  # words side by side
_LATIN = re.compile(r"[\0-\u024f]*")  # nothing here changes under NFC


class _PairTree:
    """The lowest key over the pairs of one long word."""

    def __init__(self, keys: list[int], none: int):
        self.size = 1 << max(0, len(keys) - 1).bit_length()
        self.low = [none] * self.size + keys + [none] * (self.size - len(keys))
        for i in range(self.size - 1, 0, -1):
            self.low[i] = min(self.low[2 * i], self.low[2 * i + 1])

    def put(self, position: int, key: int) -> None:
        low, i = self.low, position + self.size
        low[i] = key
        while i > 1:
            i >>= 1
            least = min(low[2 * i], low[2 * i + 1])
            if low[i] == least:
                return
            low[i] = least


class WordBpe:
    """A tokenizer file whose model is BPE with word ends."""

    def __init__(self, tokenizer_json: str):
        spec, self.rules = json.loads(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        model, added = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        if self._words("a b") != ["a", "b"] or spec.get("decoder") or model.get("continuing_subword_prefix"):
            raise ValueError("the tokenizer must drop the blanks between words and join tokens with blanks")
        self.cut = self._latin_pattern(spec)
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        self.byte_names = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.names = {i: text for text, i in (vocab | added).items()}
        self.none = max(self.names) + 1  # the id of no token
        # Ids of single bytes, inside a word and at its end, by the character that stands for the byte.
        self.inner, self.last = np.full((2, 0x144), self.none)
        for c in filter(lambda x: len(x) == 1 and ord(x) < 0x144, vocab):
            self.inner[ord(c)], self.last[ord(c)] = vocab[c], vocab[c + end]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocab[a] * (self.none + 1) + vocab[b] for a, b in merges] + [1 << 62])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges] + [self.none])
        self.added = {text: np.array([i], "<u4").tobytes() for text, i in added.items()}
        self.marks = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.stretches: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    @staticmethod
    def _latin_pattern(spec: dict) -> regex.Pattern | None:
        """The pattern that cuts lower-cased text into words, if the file prepares text in no other way."""
        clean, (split, *rest) = spec["normalizer"] or {}, (spec["pre_tokenizer"].get("pretokenizers") or [{}])
        steps = [(n["type"], n.get("pattern")) for n in clean.get("normalizers", [])]
        lower = steps == [("NFC", None), ("Replace", {"Regex": r"\s+"}), ("Lowercase", None)]
        whole = split.get("behavior") == "Removed" and split.get("invert") and [r["type"] for r in rest] == ["ByteLevel"]
        return regex.compile(split["pattern"]["Regex"]) if lower and whole and "Regex" in split["pattern"] else None

    def _stretch_words(self, stretch: str) -> list[str]:
        if not self.cut or not _LATIN.fullmatch(stretch):
            return self._words(stretch)
        words = self.cut.findall(stretch.lower())
        if stretch.isascii() and stretch.isprintable():
            return words
        return [w.encode().decode("latin-1").translate(self.byte_names) for w in words]

    def _words(self, text: str) -> list[str]:
        """The words as the vocabulary writes them: a character for each byte."""
        clean = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(clean)]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of pairs; one beyond the last for pairs that do not merge."""
        key = a * (self.none + 1) + b
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.order[at], len(self.pairs) - 1)

    def _start(self, words: list[str], size: int) -> np.ndarray:
        """A row of ``size + 1`` ids for each word, those of its bytes and then ``none``."""
        codes = np.array(words, f"<U{size}").view(np.uint32).reshape(-1, size)
        n, row = (codes > 0).sum(axis=1), np.arange(len(words))
        ids = np.where(codes > 0, self.inner[codes], self.none)
        ids[row, n - 1] = self.last[codes[row, n - 1]]
        return np.pad(ids, ((0, 0), (0, 1)), constant_values=self.none)

    def _merge_together(self, words: list[str], size: int) -> np.ndarray:
        ids = self._start(words, size)
        none = (len(self.pairs) - 1) * size
        tree = np.empty((len(words), 2 * size), np.int64)
        tree[:, size:] = self._ranks(ids[:, :-1], ids[:, 1:]) * size + np.arange(size)
        for i in range(size - 1, 0, -1):
            tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])
        before, after = (np.tile(np.arange(size + 1) + step, (len(words), 1)) for step in (-1, 1))
        live = np.flatnonzero(tree[:, 1] < none)
        while len(live):
            which, at = np.divmod(tree[live, 1], size)
            gone = after[live, at]
            then = after[live, gone]
            ids[live, at], ids[live, gone] = self.merged[which], self.none
            after[live, at], before[live, then] = then, at
            # The pairs that begin at the merged token and at the one before it; a first token has none before it.
            changed = np.stack([at, np.where(before[live, at] < 0, at, before[live, at])])
            tree[live, size + gone] = none
            tree[live, size + changed] = self._ranks(ids[live, changed], ids[live, after[live, changed]]) * size + changed
            node = size + np.vstack([changed, gone])
            for _ in range(size.bit_length() - 1):
                node >>= 1
                tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
            live = live[tree[live, 1] < none]
        return ids

    def _merge_long(self, word: str) -> np.ndarray:
        start = self._start([word], len(word))[0]
        ranks, n = self._ranks(start[:-1], start[1:]).tolist(), len(word)
        ids, none, known = start.tolist(), (len(self.pairs) - 1) * n, {}

        def key(a: int, b: int) -> int:
            pair = ids[a], ids[b]
            if pair not in known:
                known[pair] = int(self._ranks(*map(np.array, pair)))
            return min(none, known[pair] * n + a)

        tree = _PairTree([min(none, r * n + i) for i, r in enumerate(ranks)], none)
        before, after = list(range(-1, n)), list(range(1, n + 2))
        while (lowest := tree.low[1]) < none:
            which, at = divmod(lowest, n)
            gone = after[at]
            then = after[at] = after[gone]
            ids[at], ids[gone], before[then] = int(self.merged[which]), self.none, at
            tree.put(gone, none)
            tree.put(at, key(at, then))
            if before[at] >= 0:
                tree.put(before[at], key(before[at], at))
        return np.array(ids)

    def _learn_words(self, words: Iterable[str]) -> None:
        by_size: dict[int, list[str]] = {}
        for w in words:
            by_size.setdefault(next((s for s in _SIZES if len(w) <= s), 0), []).append(w)
        for w in by_size.pop(0, []):
            ids = self._merge_long(w)
            self.words[w] = ids[ids != self.none].astype("<u4").tobytes()
        for size, group in by_size.items():
            for at in range(0, len(group), _SLICE):
                part = group[at : at + _SLICE]
                ids = self._merge_together(part, size)
                held = ids != self.none
                flat, ends = ids[held].astype("<u4").tobytes(), (4 * np.cumsum(held.sum(axis=1))).tolist()
                self.words.update(zip(part, (flat[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))

    def _learn(self, stretches: set[str]) -> None:
        """Add the ids of new stretches of text. Old ones are forgotten if there are too many."""
        missing = stretches.difference(self.stretches)
        if len(self.stretches) + len(missing) > _REMEMBERED:
            self.stretches.clear()
            missing = stretches
        words = {s: self._stretch_words(s) for s in missing}
        different = set(chain.from_iterable(words.values()))
        if len(self.words) + len(different) > _REMEMBERED:
            self.words.clear()
        self._learn_words(different.difference(self.words))
        for s, found in words.items():
            self.stretches[s] = b"".join([self.words[w] for w in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids. The strings of special tokens get the ids of those tokens."""
        parts = [re.split(f"({self.marks.pattern})", t) if self.marks.search(t) else [t] for t in texts]
        cut = [[p if i % 2 else p.replace("\n", " ").split(" ") for i, p in enumerate(ps)] for ps in parts]
        self._learn({s for ps in cut for p in ps[::2] for s in p})
        return [b"".join([self.added[p] if i % 2 else b"".join(map(self.stretches.__getitem__, p)) for i, p in enumerate(ps)])
                for ps in cut]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings joined by blanks, special tokens included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _held(tokenizer_json: str) -> WordBpe:
    """Kept by a worker from task to task, with all it remembers."""
    return WordBpe(tokenizer_json)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of rows with about ``_TOGETHER`` characters: the first row, and the texts. A null text is empty."""
    held: list[str] = []
    start = size = 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= _TOGETHER or i + 1 == len(texts):
            yield start, held
            held, start, size = [], i + 1, 0


def tokenized(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """The id and ``tokens`` of each row: little-endian unsigned 32-bit ids. A null text is empty and has none.

    ``decode`` adds ``decoded``, the tokens as text again; see ``decoder`` for tokens that are stored.
    """
    file = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.select(id_col).schema[0].dataType
    schema = StructType([StructField("id", id_type), StructField("tokens", BinaryType())] + decode * [StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _held(file.value)
        for batch in batches:
            for start, texts in _slices(batch.column(1)):
                ids = bpe.encode(texts)
                columns = [batch.column(0).slice(start, len(texts)), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array(map(bpe.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decoder(spark: SparkSession, tokenizer_json: str) -> Callable[[Column], Column]:
    """A function from a column of token ids, as ``tokenized`` gives them, to text. Null ids are none."""
    file = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _held(file.value)
        for part in parts:
            yield pd.Series([bpe.decode(ids or b"") for ids in part], dtype=object)

    return run
