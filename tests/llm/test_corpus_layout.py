"""Mixing, packing, sharding, archives and search: exact laws, round trips and brute force on made-up rows."""

from __future__ import annotations

import glob
import hashlib
import os
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import entropy_mixing, hilbert, jobs, packing, pstable_search, warc

DOCS = "doc_id long, text string, source string, size string, position string"


def mixed_docs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(n), f"s{i % 4}" if i % 9 else None, "x", None) for i, n in enumerate(rng.lognormal(3, 1, 600))]
    rows += [(1000 + i, "same size here", "s1", None, None) for i in range(300)]  # one hot size
    return spark.createDataFrame([*rows, (5000, None, "s0", "", ""), (5001, "", "only empty", "", "")], DOCS)


def shared_by_weight(sizes):
    """Targets by repeated sharing, as the rule is told."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > 2 * sizes[s]]
        if not over:
            return full | {s: left * weight[s] / total for s in free}
        for s in over:
            full[s] = 2.0 * sizes[s]
        left = 1.5 * sum(sizes.values()) - sum(full.values())


def test_mix_meets_its_targets(spark):
    docs = mixed_docs(spark)
    rows = entropy_mixing.mix(docs, jobs.source_targets).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in {r.source for r in rows}}
    want = shared_by_weight(sizes)
    assert len(rows) == docs.count() and {r.copies for r in rows} <= {0, 1, 2}
    for source in sizes:
        of = [r for r in rows if r.source == source]
        assert of[0].target == pytest.approx(want[source]) and of[0].source_size == sizes[source]
        assert abs(sum(r.copies * r["size"] for r in of) - want[source]) <= max(3, 0.01 * want[source]), source
    again = {r.doc_id: r.copies for r in entropy_mixing.mix(docs.repartition(7), jobs.source_targets).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    repeated = entropy_mixing.repeat_documents(docs, jobs.source_targets)
    assert repeated.columns == docs.columns
    assert {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()} == {k: v for k, v in again.items() if v}


def test_rates_are_exponential_in_size(spark):
    cells = spark.createDataFrame([("=a", s, 10) for s in (1, 5, 20, 80)], "key string, size long, n long")
    targets = spark.createDataFrame([("=a", 1060, 500.0)], "key string, source_size long, target double")
    m = entropy_mixing.solve_multipliers(cells, targets, 2, jobs.run_dir(spark, "test")).first().multiplier
    assert m < 0 and sum(10 * s * np.exp(m * s) for s in (1, 5, 20, 80)) == pytest.approx(500)


def test_packing_round_trip(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [None, "", "<|endoftext|> ö\r\n  x", "word " * 9000, *("some text " * (i % 700) for i in range(400))]
    docs = spark.createDataFrame([(i, t, "k", "k") for i, t in enumerate([*texts, "twice"])] + [(len(texts), "twice", "k", "k")],
                                 "doc_id long, text string, offset string, length string")
    packed = packing.pack(packing.tokenized_pieces(docs, jobs.tokenizer_file())).collect()
    ids = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        part = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(part) == r.length <= 2048 and (r.piece == 0 or r.length == 2048)
        if r.doc_id < len(texts):
            assert r.start == len(ids.setdefault(r.doc_id, []))
            ids[r.doc_id] += part
    for i, t in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 2048 + 1
    assert packing.pack(packing.tokenized_pieces(docs.limit(0), jobs.tokenizer_file())).collect() == []


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000"])
def test_long_blank_runs_are_tokenised(blank):
    file = jobs.tokenizer_file()
    encoder, tokenizer = packing.encoding(file), Tokenizer.from_str(file)
    for n, after in [(9_999, "x"), (10_000, "x"), (12_001, "\n"), (12_001, " ends"), (20_000, "")]:
        text = f"some{blank * n}{after}"
        assert packing.encoded(encoder, text, 0).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    text = f"a{blank * 1_500_000}b{blank * 1_500_000}"
    ids = packing.encoded(encoder, text, 0).tolist()
    assert encoder.decode(ids[:-1]) == text


def test_at_most_two_large_pieces_share_a_sequence():
    runs = packing.plan_sequences({700: 5, 1300: 2, 683: 3, 100: 9}, 2048)
    large = np.zeros(20, int)
    for length, _, count, first, _ in runs:
        large[first : first + count] += length > 2048 // 3
    assert large.max() == 2


@pytest.mark.parametrize(("n", "bits"), [(2, 3), (3, 2), (4, 2)])
def test_hilbert_curve_visits_neighbours(spark, n, bits):
    cells = list(product(range(1 << bits), repeat=n))
    rows = spark.createDataFrame(cells, ", ".join(f"c{i} int" for i in range(n)))
    index = hilbert.hilbert_index([F.col(f"c{i}") for i in range(n)], bits)
    got = sorted((r[n], tuple(r)[:n]) for r in rows.withColumn("h", index).collect())
    assert [h for h, _ in got] == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y, strict=True)) == 1 for (_, x), (_, y) in zip(got, got[1:], strict=False))


def test_shards_are_equal_and_narrow(spark):
    rows = spark.range(4000).select("id", (F.rand(1) * 100).cast("int").alias("a"), (F.rand(2) * 100).cast("int").alias("b"),
                                    F.lit("x").alias("curve")).withColumn("a", F.when(F.col("id") % 50 > 0, F.col("a")))
    got = hilbert.assign_shards(rows.where("id < 3999"), ["a", "b"], 16, ["id"]).toPandas()
    sizes = got.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert len(sizes) == 16 and set(sizes["size"]) == {249, 250}
    assert (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    read = sum(((g.a.min() <= 10) & (10 <= g.a.max())) for _, g in got.groupby("shard"))
    other = sum(((g.b.min() <= 10) & (10 <= g.b.max())) for _, g in got.groupby("shard"))
    assert read <= 8 and other <= 8
    assert hilbert.assign_shards(rows.limit(0), ["a"], 4, ["id"]).collect() == []


def test_shard_files_can_be_skipped(spark, scratch):
    """Filters on either column leave most files out by their statistics; a caller's own ``shard`` column stays."""
    rows = spark.range(4000).select("id", (F.rand(1) * 100).cast("int").alias("a"), (F.rand(2) * 100).cast("int").alias("b"),
                                    F.lit("mine").alias("shard"), F.lit(7).alias("SLOT"))
    hilbert.write_shards(rows, ["a", "b"], 16, ["id"], f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    columns = ["id", "a", "b", "shard", "SLOT"]
    assert sorted(map(tuple, back.select(columns).collect())) == sorted(map(tuple, rows.collect()))
    assert back.select("shard_").distinct().count() == 16
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/out/shard_=*/*.parquet")]
    for column in (1, 2):
        stats = [m.row_group(g).column(column).statistics for m in files for g in range(m.num_row_groups)]
        assert sum(s.min <= 10 <= s.max for s in stats) <= len(stats) / 2


def test_archives_round_trip(spark):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    pages = [(1, "http://a/\r\nX: y", tricky), (2, None, None), (3, "u", "é" * 60_000), (4, "u", tricky), (5, "u", "short"),
             (6, "u", "short"), (7, None, tricky), (8, "u", "0\r\n\r\n" * 9000)]
    path = f"{jobs.run_dir(spark, 'test')}/archives"
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    warc.write_archives(frame, path, segment_bytes=1000)
    got = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    assert len(got) == len(pages) and all(r.intact for r in got.values())
    for page_id, _, html in pages:
        r, payload = got[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.refers_to == (7 if page_id in (1, 4) else None)
        assert (r.payload is None) == (r.record_type == "revisit") == (page_id in (1, 4))
        assert r.payload is None or bytes(r.payload) == payload


def test_no_page_is_lost_where_the_reader_refills_its_buffer(spark):
    """Records end at every offset from 40 bytes before to 40 bytes after a multiple of 64 KiB."""
    def length(page_id, n):
        return sum(len(r) + 4 for r in warc.page_records(str(page_id), "u", b"x" * n, None, "0" * 40, 1 << 20))

    rows, end = [], 0
    for i in range(81):
        page_id, target = 1000 + i, (i + 1) * (1 << 16) - 40 + i
        n = next(n for n in range(target - end - 700, target - end) if end + length(page_id, n) >= target)
        end += length(page_id, n)
        rows.append((page_id, "u", "x" * n))
    path = f"{jobs.run_dir(spark, 'test')}/archives"
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(frame, path, segment_bytes=1 << 20, least_revisit_bytes=1 << 20)
    got = warc.read_pages(spark, path).select("page_id", "payload_bytes", "intact").collect()
    assert sorted(map(tuple, got)) == [(i, len(html), True) for i, _, html in rows]


def test_values_that_end_like_a_version_line(spark):
    path = f"{jobs.run_dir(spark, 'test')}/archives"
    rows = [(i, "http://a/?about=WARC/1.1", f"{i}") for i in range(5)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    assert sorted(r.page_id for r in warc.read_pages(spark, path).where("intact").collect()) == list(range(5))


def test_archives_keep_repeated_and_missing_ids(spark):
    """Large ids stay exact, an id may have several payloads, and a page may have no id."""
    big = 2**60 + 1
    pages = [(big, "u", "x" * 2000), (5, "u", "x" * 2000), (5, "u", "y" * 2000), (None, None, "x" * 2000), (None, "u", None)]
    path = f"{jobs.run_dir(spark, 'test')}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = [(r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload[:1])) for r in warc.read_pages(spark, path).collect()]
    assert sorted(got, key=repr) == sorted(
        [(big, "response", None, b"x"), (5, "revisit", big, None), (5, "response", None, b"y"), (None, "response", None, b"x"),
         (None, "response", None, b"")], key=repr)


def test_lost_segments_are_noticed(spark):
    path = f"{jobs.run_dir(spark, 'test')}/archives"
    warc.write_archives(spark.createDataFrame([(1, "u", "x" * 5000)], "page_id long, url string, html string"), path, 1000)
    records = warc.read_records(spark, path)
    assert warc.reassembled(records).first().whole
    assert not warc.reassembled(records.where("segment != 3")).first().whole


def test_search_finds_neighbours(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    x[200:260] = x[200]  # copies: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] * 24), (9080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    got = pstable_search.nearest(frame, F.col("vec_id") % 20 == 0, 20, pstable_search.Hashing(block=100)).toPandas()
    found = 0
    for q, part in got.groupby("query_id"):
        part = part.sort_values("rank")
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -score.round(12)))[:20]
        assert len(part) == 20 and part["rank"].tolist() == list(range(1, 21)) and q not in set(part.vec_id)
        assert np.allclose(part.score, score[part.vec_id])
        assert sorted(zip(-part.score, part.vec_id, strict=True)) == list(zip(-part.score, part.vec_id, strict=True))
        found += len(set(best) & set(part.vec_id))
    assert got.query_id.nunique() == 75 and found >= 0.9 * 20 * 75
    few = pstable_search.nearest(frame.where("vec_id < 5"), F.col("vec_id") == 0, 20)
    assert few.count() == 4
    assert pstable_search.nearest(frame.where("vec_id >= 9000 AND vec_id < 9080"), F.lit(True), 20).count() == 0


@pytest.mark.parametrize("longest", [1, 30])
def test_search_fills_up_for_isolated_vectors(spark, longest):
    """Tight clusters, clusters smaller than the answer and single vectors; then also a few very long ones."""
    rng = np.random.default_rng(8)
    sizes = [60] * 20 + [5] * 20 + [1] * 40
    x = np.repeat(rng.normal(size=(len(sizes), 16)), sizes, axis=0)
    x = x / np.linalg.norm(x, axis=1)[:, None] + rng.normal(size=x.shape) * 0.002
    x[:3] *= longest
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    asks = (F.col("vec_id") % 20 == 0) | (F.col("vec_id") >= 1200)
    got = pstable_search.nearest(frame, asks, 20, pstable_search.Hashing(block=100)).toPandas()
    asked = [i for i in range(len(x)) if i % 20 == 0 or i >= 1200]
    assert got.groupby("query_id").size().to_dict() == dict.fromkeys(asked, 20)
    score = x[asked] @ x.T
    score[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-score, axis=1)[:, :20]
    found = got.groupby("query_id").vec_id.agg(set)
    assert sum(len(found[q] & set(b)) for q, b in zip(asked, best.tolist(), strict=True)) >= 0.9 * 20 * len(asked)


def test_search_ties_go_to_the_smaller_id(spark):
    """Binary vectors: far more than 20 different ones share the score at the cut."""
    x = np.random.default_rng(9).permutation(np.array([v for v in product([0.0, 1.0], repeat=10) if sum(v) == 5]))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = pstable_search.nearest(frame, F.col("vec_id") < 40, 20, pstable_search.Hashing(reach=2.0)).toPandas()
    for q, part in got.groupby("query_id"):
        score = x @ x[q]
        score[q] = -np.inf
        assert part.sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(len(x)), -score))[:20].tolist()
    assert got.query_id.nunique() == 40


def test_search_compares_a_part_of_the_queries_at_a_time(spark, monkeypatch):
    """Every vector asks, and one task never holds all of them."""
    compare, most = pstable_search._compare, 150

    def watched(index, k):
        run = compare(index, k)

        def checked(key, data, queries):
            assert len(queries) <= most
            return run(key, data, queries)

        return checked

    monkeypatch.setattr(pstable_search, "_compare", watched)
    x = np.random.default_rng(10).normal(size=(600, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = pstable_search.nearest(frame, F.lit(True), 5, pstable_search.Hashing(block=100))
    assert got.count() == 5 * 600


@pytest.mark.parametrize("reach", [0.5, 0.95, 2.0])
def test_blocks_know_visited_buckets_without_ranking_all(reach):
    """A few queries at a time, over any part of the buckets; queries between two cells give buckets of equal chance."""
    rng = np.random.default_rng(12)
    x = rng.normal(size=(900, 6)).round(1)
    index = pstable_search._Index(6, np.linalg.norm(x, axis=1).max(), 21, pstable_search.Hashing(reach=reach))
    index.directions[0][:, 1] = index.directions[0][:, 0]  # cells of two directions have the same chances
    index.shift[0][1] = index.shift[0][0]
    codes = np.unique(np.concatenate([index.codes(x, 0), rng.integers(0, 16**4, 500)]))
    index.add_table(codes, rng.integers(1, 9, len(codes)))
    queries, far = x[:80], rng.uniform(0.01, 9, 80)
    seen, last = index.visited(queries, far, 0)
    for some in (np.arange(len(codes)), np.sort(rng.choice(len(codes), 70, replace=False)), np.array([0])):
        for part in (slice(0, 80), slice(3, 4), slice(17, 60)):
            got = index.visited_among(some, queries[part], far[part], last[part], 0)
            assert (got == seen[part][:, some]).all()


def test_merged_candidates_are_the_smallest_different_ones(spark):
    """Every item comes once or twice, in the same list or in two; some groups have fewer items than asked for."""
    rng, rows, want = np.random.default_rng(13), [], {}
    for group, size in enumerate([0, 1, 4, 5, 6, 60]):
        items = [(float(-rng.integers(0, 9)), i, f"v{i}") for i in range(size)]
        both = [*items, *items[::2], *items[1:4:2]]
        want[group] = sorted(items)[:5]
        parts = rng.integers(0, 4, len(both))
        rows += [(group, [x for x, p in zip(both, parts, strict=True) if p == n]) for n in range(4)]
    frame = spark.createDataFrame(rows, "group int, near array<struct<minus:double,first:long,id:string>>")
    got = frame.groupBy("group").agg(pstable_search._smallest("near", 5, 2).alias("near")).collect()
    assert {r.group: [tuple(x) for x in r.near] for r in got} == want
