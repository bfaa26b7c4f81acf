"""Held-out accuracy of the trained models, and the whole pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adlens.llm import byte_cnn, jobs, mil_quality, packing
from adlens.workspace import read_table


def test_quality_on_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = jobs.document_quality(spark, base).join(read_table(spark, base, "labels"), "doc_id").where("held_out AND quality IS NOT NULL")
    good, bad = (got.where(F.col("quality") == q).agg(F.avg("predicted")).first()[0] for q in (1, 0))
    assert good >= 0.97 and bad <= 0.3


def test_language_of_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = jobs.document_language(spark, base).join(read_table(spark, base, "documents").select("doc_id", "lang"), "doc_id")
    assert got.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_models_take_any_text(spark):
    texts = [(None,), ("",), ("12 34 !?",), ("é",), ("word " * 60_000,)]
    frame = spark.createDataFrame(texts, "text string")
    for labels in ([], [1, 1], [0, 1]):
        model = mil_quality.fit([b"good text", b"bad *** text"][: len(labels)], np.array(labels), steps=5)
        assert all(0 <= r[0] <= 1 for r in frame.select(mil_quality.quality(F.col("text"), model)).collect())
    for languages in ([], ["aa"], ["aa", "bb"]):
        model = byte_cnn.fit([b"some text", b"other"][: len(languages)], languages, steps=5)
        found = [r[0] for r in frame.select(byte_cnn.language(F.col("text"), model)).collect()]
        assert [f.lang_pred == "und" for f in found] == [True, True, True, not languages, not languages]
        assert all(0 <= f.score <= 1 for f in found)


def test_language_network_equals_plain_loops():
    """Probabilities by the definition of the network, and gradients by small differences of the loss."""
    model = byte_cnn.fit([b"some text of one", b"und anderes hier"], ["aa", "bb"], steps=3)
    rows = byte_cnn.windows([b"a short window", b"zwei " * 40, b""])[0]
    for name, w in model.weights.items():
        model.weights[name] = w.astype(np.float64)
    w, widths = model.weights, np.repeat(byte_cnn._WIDTHS, byte_cnn._FILTERS)

    def probabilities(row):
        vectors, top = [w["embed"][b] for b in row], []
        for f, width in enumerate(widths):
            kernel = w["filters"][:, f].reshape(-1, vectors[0].size)
            peak = max(sum(float(vectors[at + j] @ kernel[j]) for j in range(width)) for at in range(len(row) - byte_cnn._SPAN + 1))
            top.append(max(0.0, peak + w["shift"][f]))
        e = np.exp(np.array(top) @ w["dense"] + w["bias"])
        return e / e.sum()

    assert np.allclose(model.probabilities(rows), [probabilities(r) for r in rows])
    y = np.array([0, 1, 1])
    loss = lambda: -np.log(model.probabilities(rows)[np.arange(3), y]).mean()
    rng = np.random.default_rng(1)
    for name, gradient in model._gradients(rows, y).items():
        for at in rng.choice(np.flatnonzero(gradient), 5):
            weight, step = w[name].reshape(-1), 1e-6
            weight[at] += step
            up = loss()
            weight[at] -= 2 * step
            assert (up - loss()) / (2 * step) == pytest.approx(gradient.reshape(-1)[at], rel=1e-3, abs=1e-7), name
            weight[at] += step


def test_quality_network_equals_plain_loops():
    """Scores by the definition of gated attention, and gradients by small differences of the loss."""
    texts = [b"good plain words " * 50, b"bad *** words", b"", b"one passage of text " * 16]
    model = mil_quality.fit(texts[:2], np.array([1, 0]), steps=3)
    for name, w in model.weights.items():
        model.weights[name] = w.astype(np.float64)
    w, (x, first), y = model.weights, mil_quality.passages(texts), np.array([1, 0, 1, 0])
    assert np.diff(first).tolist() == [3, 1, 1, 1]
    squash = lambda v: 1 / (1 + np.exp(-v))

    def score(passages):
        hidden = [np.tanh(p @ w["encode"] + w["shift"]) for p in passages]
        pull = [np.exp((np.tanh(h @ w["value"]) * squash(h @ w["gate"])) @ w["attend"]) for h in hidden]
        mean = sum(h * a for h, a in zip(hidden, pull, strict=True)) / sum(pull)
        return squash(mean @ w["score"] + w["bias"][0])

    assert np.allclose(model.predict(texts), [score(x[a:b]) for a, b in zip(first, first[1:], strict=False)])

    def loss():
        p = model._forward(x, first)["p"]
        return -np.where(y == 1, np.log(p), np.log(1 - p)).mean()

    rng = np.random.default_rng(1)
    for name, gradient in model._gradients(x, first, y).items():
        for at in rng.choice(np.flatnonzero(gradient), 5):
            weight, step = w[name].reshape(-1), 1e-6
            weight[at] += step
            up = loss()
            weight[at] -= 2 * step
            assert (up - loss()) / (2 * step) == pytest.approx(gradient.reshape(-1)[at], rel=1e-3, abs=1e-7), name
            weight[at] += step


def test_jobs_on_empty_tables(spark, data_root, scratch):
    for name in ("documents", "labels", "pages", "embeddings"):
        read_table(spark, f"{data_root}/sf0.001", name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.document_quality, jobs.source_mix, jobs.nearest_vectors, jobs.document_language, jobs.document_shards,
                jobs.quality_rules, jobs.page_archives, jobs.license_mentions, jobs.training_sequences,
                jobs.near_duplicate_groups, jobs.token_round_trip, corpus_pipeline.run):
        assert job(spark, scratch).collect() == [], job.__name__


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_pipeline_stages(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    # The added columns have names that the stages use themselves.
    own = ("quality_score", "copies", "group", "version", "component_id", "piece", "row", "tokens", "size")
    docs = read_table(spark, base, "documents").withColumns({c: F.lit("own") for c in own})
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, base).toPandas().astype(object).where(lambda x: x.notna(), None), docs.schema)
        assert docs.columns == columns and 0 < docs.count() < 2 * count, name
        assert docs.select(*own).distinct().collect() == [("own",) * len(own)], name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.where("piece = 0").count() == docs.count()
    # The sequences hold every text: cut at the end token and decoded, they give the documents back.
    encoding = packing.encoding(jobs.tokenizer_file())
    rows = packing.sequences(packed).collect()
    assert all(len(r.tokens) <= 4 * packing.CAPACITY for r in rows)
    whole = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in rows}
    parts = {}
    for r in packed.orderBy("sequence_id").collect():
        parts.setdefault((r.doc_id, r.start), []).append(whole[r.sequence_id][r.offset : r.offset + r.length])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id, text in texts.items():
        ids = np.concatenate([parts[k][0] for k in sorted(k for k in parts if k[0] == doc_id)])
        assert ids[-1] == 0 and encoding.decode(ids[:-1].tolist()) == text
