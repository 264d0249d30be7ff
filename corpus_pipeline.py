"""From raw documents to packed training windows, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.decontaminate import remove_benchmark_spans
from parkflow.llm.jobs import tokenizer_file
from parkflow.llm.ngram_join import similar_components
from parkflow.llm.packing import pack_documents
from parkflow.llm.quality import keep_good
from parkflow.llm.suffix_dedup import drop_repeated_bytes
from parkflow.session import run_dir
from parkflow.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with n_chars, if they have it, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and their language's perplexity band."""
    return keep_good(docs, run_dir(spark, "quality"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, and all others. Rows with equal ids stay or go together."""
    found = similar_components(docs, run_dir(spark, "near-copies"))
    return docs.join(found.where("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of 50 bytes or more that an earlier document has."""
    return _measured(drop_repeated_bytes(docs))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _measured(remove_benchmark_spans(docs, read_table(spark, sf_dir, "benchmark")))


def training_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in windows of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram join", one_of_each_group),
    ("suffix-array dedup", repeated_strings),
    ("benchmark decontamination", benchmark_passages),
    ("packing", training_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's table is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
