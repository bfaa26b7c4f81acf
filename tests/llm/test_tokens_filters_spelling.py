"""Word BPE, the filter audit and spelling variants against the tokenizers library and plain Python, on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import filter_audit, jobs, spelling_variants, word_bpe
from adlens.workspace import run_dir


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_strings(n):
    rng = random.Random(4)
    pools = [range(1, 0x250), range(0x300, 0x3D0), range(0x1E00, 0x2100), range(0x4E00, 0x4F00), range(0x1F300, 0x1F700),
             [0x20, 9, 10, 11, 0x85, 0xA0, 0x1C, 0x3000, 0x2028], [ord(c) for c in "'streve "], range(0x1100, 0x1200)]
    for i in range(n):
        chosen = [*rng.choices(pools, k=2), pools[5]]
        text = "".join(chr(rng.choice(rng.choice(chosen))) for _ in range(rng.randint(0, 40)))
        yield text + "<|endoftext|>" + text if i % 7 == 0 else text


def test_ids_and_text_equal_the_library(spark, tokenizer):
    library, file = Tokenizer.from_file(tokenizer), jobs.tokenizer_file(tokenizer)
    rng = random.Random(5)
    long_word = "".join(rng.choice("etaoinshrdlu") for _ in range(20_000))
    texts = [None, "", long_word, "ab" * 5000, "x" * 65 + " " + "y" * 64, "word " * 50_000, *odd_strings(4000)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "row long, text string, tokens string")
    found = word_bpe.tokenized(frame, file, "row", decode=True)
    got = {r.row: r for r in found.withColumn("again", word_bpe.decoder(spark, file)(F.col("tokens"))).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].tokens, "<u4").tolist() == want, repr(text)[:80]
        assert got[i].decoded == got[i].again == library.decode(want, skip_special_tokens=False)


def test_bounded_memory_changes_no_ids(tokenizer, monkeypatch):
    file = jobs.tokenizer_file(tokenizer)
    texts = [*odd_strings(300)]
    want = word_bpe.WordBpe(file).encode(texts)
    monkeypatch.setattr(word_bpe, "_REMEMBERED", 50)
    small = word_bpe.WordBpe(file)
    assert [small.encode([t])[0] for t in texts] == want
    assert [small.encode([t])[0] for t in reversed(texts)] == want[::-1]


def test_tokenizers_that_keep_blanks_are_refused(tokenizer):
    with pytest.raises(ValueError, match="blanks"):
        word_bpe.WordBpe(jobs.tokenizer_file(os.path.join(os.path.dirname(tokenizer), "byte_bpe_50k.json")))


DOCS = "doc_id long, text string, lang string, good boolean, toxic boolean, n string, part string"  # the last two clash with inner names


def slow_audit(rows):
    """Follow every document through every order."""
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))

    def fails(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": i > first[text]}

    judged = [(lang or "", fails(i, text), good, toxic) for i, text, lang, good, toxic, *_ in rows]
    out = {}
    for part in {p for p, *_ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [j for j in judged if j[0] == part]
            for step, f in enumerate(order, 1):
                gone = [j for j in left if j[1][f]]
                left = [j for j in left if not j[1][f]]
                all_failing = [j for j in judged if j[0] == part and j[1][f]]
                out[part, order, step] = (f, len(left), len(gone), len(all_failing) - len(gone),
                                          sum(sum(j[1].values()) == 1 for j in all_failing), sum(bool(j[2]) for j in gone), sum(bool(j[3]) for j in gone))
    shapley = Counter()
    for (part, _, _), v in out.items():
        shapley[part, v[0]] += v[2]
    return {k: (*v, shapley[k[0], v[0]]) for k, v in out.items()}


def test_filters_in_every_order(spark):
    rng = random.Random(6)
    texts = [None, "", "\t\n", "A", "x " * 150, "é" * 300, "#"]
    for _ in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 9) + str(rng.randint(0, rng.choice([3, 999]))) for _ in range(rng.choice([90, 99, 100, 130]))]
        texts.append(" ".join(w.upper() if rng.random() < 0.1 else w for w in words) + rng.choice(["", "", " 5%"]))
    rows = [(i, rng.choice(texts), rng.choice(["aa", "bb", "", None]), rng.choice([True, False, None]), rng.random() < 0.2, "n", "p")
            for i in rng.sample(range(10_000), 300)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("text", F.coalesce("text", F.lit("")))
    judged = docs.select("*", *[c.alias(k) for k, c in jobs.text_failures(F.col("text")).items()])
    flagged = filter_audit.with_copies_marked(judged, "text", "doc_id", "E", run_dir(spark, "test"))
    got = filter_audit.audit(flagged, list("ABCDE"), ["good", "toxic"], "lang").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == slow_audit(rows) and len(got) == 3 * 600
    assert filter_audit.audit(flagged.limit(0), list("ABCDE"), ["good", "toxic"], "lang").collect() == []


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def slow_groups(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("blocks", [1 << 23, 50])
def test_groups_equal_all_comparisons(spark, monkeypatch, blocks):
    """Words of few letters have many neighbours; small blocks send the filter in several turns."""
    monkeypatch.setattr(spelling_variants, "_MOST_BLOCKS", blocks)
    rng = random.Random(7)
    counts = {"".join(rng.choices("abcé", k=rng.randint(5, 8))): rng.choice([3, 4, 7, 20, 55, 400]) for _ in range(500)}
    counts |= {"a" * 5000: 3, "a" * 5001: 9, "aaaaa": 3}
    counts |= {"z" * 20 + "y" * i + "x" * (9 - i): 3 << i for i in range(10)}  # one chain of forms
    vocab = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n int, other string")
    assert {tuple(r) for r in spelling_variants.group_variants(vocab).collect()} == slow_groups(counts)


def test_vocabulary(spark):
    texts = [None, "", "Straße straße, STRAßE! ÀBCDE ÀBCDE", "kitten;kitten-KITTEN 1kitten2 four four four", "Àbcde àbcde " * 3]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = dict(map(tuple, spelling_variants.vocabulary(docs).collect()))
    assert got == {"straße": 3, "kitten": 4, "Àbcde": 5, "àbcde": 3}
    assert spelling_variants.group_variants(spelling_variants.vocabulary(docs.limit(0))).collect() == []
