"""Corpus reports over whole tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    codebooks, divergence, fingerprints, language, leaks, near_duplicates, neighbours, packing, pii, repeats, sharding, succession, toxicity, urls)
from skyledger.session import checkpoint_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80 % of their word pairs, and name the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=2)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector, by cosine."""
    return neighbours.nearest_vectors(_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    prototypes = language.learn_languages(docs.filter("not held_out"))
    return language.detect_language(docs.drop("lang"), prototypes)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    packed = packing.pack_sequences(packing.cut_pieces(_table(spark, data_dir, "documents"), tokenizer_path()))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that passages of 35 or more repeated words take from each document, and a hash of the rest."""
    found = repeats.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by written rules and those mined from what they cover."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in each document: counts, places, and a hash of those of fixed form."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("filter(spans, x -> x.kind != 'secret')")), 256).alias("base_sha256"),
                        F.expr(listed.format("spans")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 equally long shards in random order."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return sharding.shuffle_into_shards(_table(spark, data_dir, "documents"), 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item's words they hold."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy that ends like the next one's beginning.

    near_edited and near_next tell how much of the document its fingerprint finds in the
    edited copy and in the next document.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    length = F.char_length("text")
    edited = F.expr("concat(left(text, char_length(text) - char_length(text) div 4), left(next_value, char_length(text) div 4))")
    found = succession.with_next(docs, "doc_id", "text").select(
        "doc_id", length.cast("bigint").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprints.fingerprint("text").alias("fingerprint"), fingerprints.fingerprint(edited).alias("edited_fingerprint"),
        fingerprints.fingerprint("next_value").alias("next_fingerprint"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms each prefers."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every vector, its error, and the error summed over its label."""
    vectors = _table(spark, data_dir, "embeddings")
    books = codebooks.learn_codebooks(vectors)
    listed = "" if books is None else ",".join(map(str, books.ravel().tolist()))
    coded = codebooks.encode_vectors(vectors, np.zeros((4, 1, 1), np.int64) if books is None else books).checkpoint()
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))
