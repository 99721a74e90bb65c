"""Ready-made jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each applies one operator of this package with its production parameters to a whole table
and returns digests or decisions for every row. For texts, spans and files call the
operators themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import job, output_path
from aircal.llm import byte_bpe, decontaminate, importance, language, masked_lm, near_duplicates, periodic_runs, quality, repeated_passages, secrets, token_files, toxicity, warc

END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def hex_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@job
def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of those spans, and all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    found = secrets.find_secrets(table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s.kind != secrets.RANDOM)
    return found.select("doc_id", *map(count, secrets.PATTERNS), hex_sha256(listed(known)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


@job
def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, log-likelihood ratio and verdict of each document."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    rated = quality.rate_quality(table(spark, folder, "documents"), trusted)
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


@job
def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontaminate.match_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), hex_sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated"
    )


@job
def byte_bpe_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, folder, "documents"), tokens), tokens)
    return decoded.select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


@job
def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    model = language.fit_language_model(docs.where("doc_id is not null and not held_out"))
    return language.identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score", "accepted")


@job
def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each capture holds."""

    def field(name: str) -> Column:
        value = F.regexp_extract(F.col("metadata.content").cast("string"), rf"(?m)^{name}: (-?\d*)\r?$", 1)
        return F.when(value != "", value.cast("bigint"))

    stored = F.col("response.type") == "response"
    return warc.archive_pages(table(spark, folder, "pages"), output_path(spark, "corpus")).select(
        field("page-id").alias("page_id"),
        F.when(stored, F.octet_length("response.content").cast("bigint")).otherwise(field("payload-length")).alias("payload_bytes"),
        F.when(stored, warc.base32_sha1(F.col("response.content"))).otherwise(F.substring_index("response.payload_digest", ":", -1)).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        field("refers-to-page").alias("refers_to"),
    )


@job
def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from three quarters of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


@job
def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-log-likelihood of each document under a model of the whole corpus."""
    scored = masked_lm.score_documents(table(spark, folder, "documents"))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "mean_log_likelihood")


@job
def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, map them back and report each document's place."""
    docs = table(spark, folder, "documents")
    written = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), output_path(spark, "corpus"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, written).select(
        "doc_id", "start", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


@job
def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document and the class's size."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents")).select("doc_id", "class_id", "class_size")


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the one with most periods, and digests."""
    longest = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return periodic_runs.periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        hex_sha256(F.array_join(listed, "")).alias("runs_sha256"),
        hex_sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )


@job
def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, those that read like the benchmark preferred."""
    drawn = importance.draw_by_importance(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


@job
def passages_kept(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stood earlier in the corpus."""
    left = repeated_passages.drop_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", hex_sha256(F.col("kept")).alias("kept_sha256"))
