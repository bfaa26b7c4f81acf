"""Corpus jobs over the tables of a folder, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    byte_cnn, entropy_mixing, filter_audit, hilbert, license_scan, line_frequency, mil_quality, packing, pstable_search, simhash,
    warc, word_bpe,
)
from adlens.llm.training import fold
from adlens.workspace import cut_lineage, read_table, run_dir

GOOD_FROM = 0.3  # documents scoring less are taken for bad


def quality_model(docs: DataFrame, labels: DataFrame) -> mil_quality.QualityModel:
    """Learn from documents outside the held-out fifth of ids."""
    known = labels.where(fold("doc_id", 5) != 0).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return mil_quality.fit_on_labels(docs.select(F.col("doc_id").alias("id"), "text"), known)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality with a model learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = quality_model(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), mil_quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of 150% of all words by the weights 5, 2, 1, none above twice its source."""
    return entropy_mixing.weighted_targets(sizes, [5, 2, 1], share=1.5, most=2.0)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Say how many words of each document the training mix takes."""
    mixed = entropy_mixing.mix(read_table(spark, base_dir, "documents"), source_targets)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from two thirds of the ids."""
    docs = read_table(spark, base_dir, "documents")
    known = docs.where(fold("doc_id", 3) != 1).select(F.col("doc_id").alias("id"), "text", "lang")
    found = byte_cnn.language(F.col("text"), byte_cnn.fit_on_documents(known))
    return docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put documents into eight shards that are narrow in source, language and size."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "source", "lang")
    placed = hilbert.assign_shards(rows, ["source", "lang", "size"], 8, ties=["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by its word counts, repetition and share of boilerplate lines."""
    judged = line_frequency.judge(read_table(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", F.coalesce(F.size("boilerplate"), F.lit(0)).alias("n_boilerplate"))


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; by default that called ``name`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes in the training sequences, with a checksum of its ids."""
    pieces = packing.tokenized_pieces(docs, tokenizer_file(tokenizer))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))


def packed_with_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Like ``packed``, with each piece's ``tokens``; ``packing.sequences`` joins them into sequences."""
    folder = run_dir(docs.sparkSession, "training_sequences")
    # Only the lengths are sorted and placed; the tokens are stored once and join their places at the end.
    pieces = cut_lineage(packing.tokenized_pieces(docs, tokenizer_file(tokenizer)).withColumn("row", F.monotonically_increasing_id()), folder)
    placed = packing.pack(pieces.select("doc_id", "piece", "row", "length")).select("row", "sequence_id", "offset")
    return pieces.join(placed, "row").select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset", "tokens")


def training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as possible."""
    return packed(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ by three bits or fewer."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and say how each page was stored."""
    path = f"{run_dir(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, base_dir, "pages"), path)
    return warc.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the licenses that each document names or quotes."""
    return license_scan.summary(license_scan.scan_licenses(read_table(spark, base_dir, "documents")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth vector, find the 20 others with the largest inner product."""
    vectors = read_table(spark, base_dir, "embeddings")
    return pstable_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def token_round_trip(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and return checksums of both, to compare tokenizer versions."""
    docs = read_table(spark, base_dir, "documents")
    found = word_bpe.tokenized(docs, tokenizer_file(tokenizer, "word_bpe_49k.json"), decode=True)
    return found.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters over a text: too short, repetitive, shouting, and with symbols of markup or code."""
    words = filter_audit.words(text)
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * filter_audit.capitals(text) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from each language in every order: the four of ``text_failures``, and copies (E)."""
    folder = run_dir(spark, "filter_interactions")
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", text.alias("text"))
    judged = docs.select("*", *[c.alias(name) for name, c in text_failures(F.col("text")).items()])
    flagged = filter_audit.with_copies_marked(judged, "text", "doc_id", "E", folder)
    marks = read_table(spark, base_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit(flagged.join(marks, "doc_id", "left"), list("ABCDE"), ["good", "toxic"], "lang")
