"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.collocations import collocations
from parkflow.llm.decontaminate import contamination_report
from parkflow.llm.lm_scoring import cross_entropy_difference
from parkflow.llm.ngram_join import similar_components
from parkflow.llm.packing import pack_documents
from parkflow.llm.quality import quality_report
from parkflow.llm.record_files import id_checksums, read_token_files, write_token_files
from parkflow.llm.sketch_dedup import near_duplicates
from parkflow.llm.spelling import spelling_forms, words_with_slips
from parkflow.llm.substring_dedup import remove_repeated_passages
from parkflow.llm.suffix_dedup import remove_repeated_bytes
from parkflow.llm.token_counts import count_tokens
from parkflow.llm.url_rules import judge_urls
from parkflow.session import run_dir
from parkflow.sources.tables import read_table

#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and subword tokens of every document, and which exceed 4096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files, read them back, and return what was read."""
    out = run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), out, end_id=2)
    return id_checksums(read_token_files(spark, out))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, in windows of ten words."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("items")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into windows of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0).drop("ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words or more that an earlier place has too."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 50 bytes or more that an earlier document has too."""
    kept = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near copies that it belongs to."""
    return similar_components(read_table(spark, folder, "documents"), run_dir(spark, "similar-documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return quality_report(read_table(spark, folder, "documents"), run_dir(spark, "quality"))


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the whole corpus."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, folder, "documents"), good)


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of the documents, tried on words of which one in 31 a document lacks a letter."""
    return spelling_forms(words_with_slips(read_table(spark, folder, "documents"), one_in=31), run_dir(spark, "word-forms"))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"), run_dir(spark, "collocations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near duplicates, and whether it is the one that is kept."""
    return near_duplicates(read_table(spark, folder, "documents"), run_dir(spark, "near-duplicates"))
