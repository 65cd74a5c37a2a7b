"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last
return the columns of docs, with the documents that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import leaks, near_duplicates, packing, pii, toxicity
from skyledger.llm.reports import tokenizer_path
from skyledger.session import checkpoint_dir, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents whose terms make them more likely toxic than not.

    Texts that are null, empty or without known terms stay, even where most labels are toxic.
    """
    checkpoint_dir(spark)
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    limit = max(0.5, toxicity.base_rate(model) + 1e-6)
    return toxicity.score_toxicity(docs, model).filter(F.col("toxicity") < limit).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 % of its five-word shingles."""
    checkpoint_dir(spark)
    copies = near_duplicates.near_duplicate_groups(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item, in any order of its passages."""
    leaked = leaks.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind; n_chars follows the new text."""
    masked = pii.find_personal_data(docs).withColumn("text", F.col("masked"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens into sequences of 4096; each row holds its token ids."""
    checkpoint_dir(spark)
    return packing.pack_sequences(packing.cut_pieces(docs, tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir; each result is written and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
