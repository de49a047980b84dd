"""One job per corpus operator: read the tables under ``data_dir`` and apply it to all rows.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm import decontamination, exact_dedup, katz, line_dedup, mixing, near_dedup, packing, quality_rules, warc
from mercata.llm import personal_data as pii
from mercata.llm import token_counts as counts
from mercata.llm.storage import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its text statistics and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents")
    return quality_rules.quality_decisions(
        docs, quality_rules.fit_rules(docs, _table(spark, data_dir, "labels")))


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many sites share, and how many lines each lost."""
    return line_dedup.remove_boilerplate(_table(spark, data_dir, "documents"), removed_col="n_removed_lines")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each source in proportion."""
    return packing.pack(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its bytes and tokens and whether it exceeds 512 tokens."""
    return counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that a mix of all sources by weight takes from it."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the spans of personal data in its text."""
    return pii.find_personal_data(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: per page, its record.

    The archives are new, so a damaged one fails the job.
    """
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?[0-9]+)>", 1).try_cast("bigint")
    damage = F.raise_error(F.concat(F.lit("damaged archive "), "archive", F.lit(": "), "problem")).cast("bigint")
    return (warc.read_archives(spark, path, payloads=False)
            .select(F.when(F.col("problem").isNotNull(), damage).otherwise(page("record_id")).alias("page_id"),
                    "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the component of near-duplicates that it belongs to."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log10 probability under a model trained on six sevenths of the documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scores = katz.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed("trained", "held_out")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words it shares with benchmark items in runs of ten, and those items."""
    found = decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
