"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder of
the other tables. Its result is written as Parquet and read again as the next one's input,
so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import job, output_path
from aircal.llm import byte_bpe, decontaminate, near_duplicates, quality, secrets
from aircal.llm.queries import table, tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.rate_quality(docs, table(spark, folder, "labels").where("quality = 1")).where("kept").select(COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs).select(COLUMNS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return decontaminate.match_benchmark(docs, table(spark, folder, "benchmark")).where("not contaminated").select(COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    return secrets.redact(secrets.find_secrets(docs)).withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids``, as little-endian 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return encoded.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scan", hide_secrets),
    ("byte-level BPE", tokenize),
]


@job
def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = output_path(spark, "corpus", f"{name.replace(' ', '-')}-{uuid.uuid4().hex}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
