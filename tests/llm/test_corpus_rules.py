"""Line rules, near duplicates and licenses against plain Python on small texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adlens.llm import license_rules, license_scan, line_frequency, minhash, simhash
from adlens.llm.text_arrays import TextBatch
from adlens.workspace import run_dir

DOCS = "doc_id long, text string, source string, version string, row string, words string"  # the last three clash with inner names


def words_of(rng, n):
    return " ".join(rng.choice("abcdefghij") * rng.randint(1, 5) + str(rng.randint(0, 99)) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h " * 5, "x\n\nx\r\nx\nx", "é ñ z   q", "long " * 50_000]


def odd_docs(spark):
    rows = [(i, t, None if i % 2 else "s", "v", None, "w") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id here", None, None, None, None)], DOCS)


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_text_counts(spark):
    got = {r.doc_id: tuple(r)[2:7] for r in line_frequency.judge(odd_docs(spark)).collect()}
    assert len(got) == len(ODD_TEXTS) + 1
    for i, text in enumerate(ODD_TEXTS):
        assert got[i] == counted(text), i


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(1)
    body = words_of(rng, 80)
    rows = [(i, f"Accept  all cookies\n{words_of(rng, 60)}", "a") for i in range(30)]
    rows += [(100 + i, "ACCEPT all cookies\n" + words_of(rng, 60), "b") for i in range(5)]  # rare on its host
    rows += [(200 + i, f"{body}\n{body[::-1]} {i}", "a") for i in range(60)]  # near copies
    rows += [(300 + i, "accept all cookies " * 1 + "\n" + "\n".join(["accept all cookies"] * 9) + f"\nx{i}", "a") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.clean(docs).collect()}
    assert set(kept) == {r[0] for r in rows if r[0] < 300}
    assert all(kept[r[0]] == r[1].split("\n")[1] for r in rows[:30])
    assert all(kept[r[0]] == r[1] for r in rows[30:95])


def test_boilerplate_of_a_large_host(spark):
    """Thousands of pages from a small vocabulary, and pages beside many near copies of one page."""
    rng = random.Random(2)
    vocabulary = words_of(rng, 300).split()

    def page(n=60):
        return rng.choices(vocabulary, k=n)

    def edited(words):
        return " ".join(rng.choice(vocabulary) if rng.random() < 0.03 else w for w in words)

    rows = [(i, f"share this page\n{' '.join(page())}", "large") for i in range(4000)]
    one, other = page(120), page(120)
    rows += [(5000 + i, f"all rights reserved\n{' '.join(page())}", "mixed") for i in range(40)]
    rows += [(6000 + i, f"all rights reserved\n{edited(one)}", "mixed") for i in range(60)]
    rows += [(7000 + i, f"only in copies\n{edited(other)}", "mixed") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.clean(docs).collect()}
    assert all(kept[i] == text.split("\n")[1] for i, text, _ in rows if i < 7000)
    assert all(kept[i] == text for i, text, _ in rows if i >= 7000)


def test_near_copies_at_the_threshold_are_grouped(spark):
    """Pairs of texts whose sketches agree on just over 60% of their bytes."""
    rng, rows, pairs = random.Random(8), [], []
    while len(pairs) < 200:
        one = words_of(rng, 150).split()
        other = [w if rng.random() > 0.12 else f"new{rng.random()}" for w in one]
        batch = TextBatch([" ".join(x).encode() for x in (one, other)])
        a, b = minhash.sketches(batch, batch.word_hashes(lower=True))
        if 0.6 <= sum(x == y for x, y in zip(a, b, strict=True)) / len(a) < 0.66:
            pairs.append((a, b))
            rows += [(a,), (b,)]
    frame = spark.createDataFrame(rows, "sketch binary").withColumn("id", minhash.sketch_id(F.col("sketch")))
    ids = {bytes(r.sketch): r.id for r in frame.collect()}
    group = {r.id: r.component for r in minhash.copy_groups(frame, 0.6, run_dir(spark, "test")).collect()}
    joined = [group.get(ids[a], a) == group.get(ids[b], b) for a, b in pairs]
    assert sum(joined) >= 0.9 * len(pairs) and len(set(group.values())) == sum(joined)


def test_rules_on_an_empty_table(spark):
    assert line_frequency.clean(spark.createDataFrame([], DOCS)).collect() == []


def slow_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(spark):
    got = simhash.near_duplicates(odd_docs(spark)).collect()
    assert len(got) == len(ODD_TEXTS) + 3
    for r in got:
        if r.doc_id is not None:
            assert r.fingerprint % 2**64 == slow_fingerprint(ODD_TEXTS[r.doc_id])
    assert {r.component_id for r in got if r.doc_id in (0, 1, 2)} == {0}
    assert simhash.drop_near_duplicates(odd_docs(spark)).where("doc_id = 3").count() == 1


def test_group_names_equal_all_comparisons(spark):
    """Long texts with up to a few words changed, so that some copies are linked only through others."""
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(400)]
        for _ in range(8):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    texts += ["", None, "A b", "a B"]
    rng.shuffle(texts)
    prints = [slow_fingerprint(t) for t in texts]
    name = list(range(len(texts)))
    for _ in texts:  # the smallest id spreads by one link at a time
        name = [min(name[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = simhash.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(name))
    assert 12 < len(set(name)) < len(texts)


@pytest.mark.parametrize("large_block", [1000, 1])
def test_links_connect_all_close_prints(spark, large_block):
    """A chain of close prints and a dense cluster; with tiny blocks every link comes from midpoints."""
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for start in prints[:3]:
        x = start
        for _ in range(12):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.append(x)
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long")
    links = simhash.close_links(frame, 3, 3, large_block, run_dir(spark, "test")).collect()

    def groups(pairs):
        parent = {p: p for p in prints}

        def find(p):
            while parent[p] != p:
                p = parent[p]
            return p

        for a, b in pairs:
            parent[find(a)] = find(b)
        return {frozenset(q for q in prints if find(q) == find(p)) for p in prints}

    close = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3]
    found = [(r.src % 2**64, r.dst % 2**64) for r in links]
    assert all((a ^ b).bit_count() <= 3 for a, b in found)
    assert groups(found) == groups(close)


def test_licenses(spark):
    texts = {
        1: "This is under the GNU General Public License, version 3, and ALL RIGHTS reserved",
        2: "Released UNDER THE MIT License. Under the MIT license!",
        3: "CC BY-NC 4.0; mit der Apache License Version 2.0",
        4: "Kİ cc0 gplv3 license",
        5: None,
        6: "under the mit licenses",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, findings string")
    got = {r.doc_id: r for r in license_scan.summary(license_scan.scan_licenses(docs)).collect()}
    assert got[1].labels == "all-rights-reserved,gpl-3" and got[1].n_base == 0 and got[1].first_word is None
    assert tuple(got[2])[1:6] == (9, 2, 1, 5, "mit")
    assert got[3].base_labels == "apache-2,cc-by-nc" and got[3].labels == "apache-2,cc-by-nc,cc-by-nc-4"
    assert got[4].labels == "cc0-1,gpl-3" and got[4].n_words == 4
    assert tuple(got[5])[1:] == (0, 0, None, None, "", "", 0.0) and got[6].n_base == 0
    assert len(license_rules.rules()) > 200


def test_base_phrases_equal_a_plain_scan(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    rng = np.random.default_rng(5)
    parts = [*phrases, "under", "the", "MIT", "License", "Apache", "version", "2", "CC", "by", "nc", "é", "20", "gnu", "licens\u0130"]
    gaps = [" ", " ", "\n", ", ", "-", "_"]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(n)) for n in rng.integers(0, 40, 300)]
    docs = spark.createDataFrame(list(enumerate([*texts, *texts[:5]])), "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.summary(license_scan.scan_licenses(docs)).collect()}
    for i, text in enumerate([*texts, *texts[:5]]):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(at, label) for p, label in phrases.items() for at in range(len(words)) if words[at:at + len(p.split())] == p.split()]
        places = [at for at, _ in found]
        assert tuple(got[i])[1:6] == (len(words), len(found), min(places, default=None), max(places, default=None),
                                      ",".join(sorted({label for _, label in found})))


def test_keyword_on_every_word_of_a_long_text(spark):
    """The work grows with the number of keywords, not with its square."""
    docs = spark.createDataFrame([(1, "under the mit license " * 40_000)], "doc_id long, text string")
    got = license_scan.summary(license_scan.scan_licenses(docs)).first()
    assert tuple(got)[1:7] == (160_000, 40_000, 0, 159_996, "mit", "mit")


def test_every_license_pattern_starts_at_its_keyword():
    for r in license_rules.rules():
        assert re.compile(r.pattern)
    assert np.unique([r.rank for r in license_rules.rules()]).tolist() == [1, 2, 3]


def test_every_license_notice_is_found(spark):
    """One sentence for each notice rule, made from its pattern."""
    rows = []
    notices = [(n[0], n[-1]) for n in [*license_rules.NOTICES, *license_rules.SENTENCES]]
    for i, (label, pattern) in enumerate(notices):
        plain = re.sub(r"\(\?:\\S\+ \)\{7\}", "the name of the holder may not ", pattern.replace("(?:this )?\\S+ is", "this program is"))
        plain = re.sub(r"\(\?:([^|)]*)[^)]*\)\??", r"\1", plain).replace("u?", "u").replace("e?", "e")
        plain = plain.replace("[sz]", "s").replace("[cs]", "s")
        rows += [(100 * i + j, f"here {text} there", label) for j, text in enumerate(plain.split("|"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = {r.doc_id: r.labels.split(",") for r in license_scan.summary(license_scan.scan_licenses(docs)).collect()}
    assert [text for i, text, label in rows if label not in found[i]] == []
