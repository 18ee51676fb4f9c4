"""Queries that apply each corpus operator to a full table. Every query takes `(spark, folder)`.

The folder contains the `documents`, `pages`, `benchmark` and `labels` Parquet tables. Models are trained on most
documents, and the rest are flagged as `held_out` so that the models can be evaluated on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import bpe, web_archives
from pulselake.llm.decontamination import find_contamination
from pulselake.llm.exact_dedup import ExactDeduplicator
from pulselake.llm.html_text import extract_text
from pulselake.llm.language_id import identify_language, train_language_model
from pulselake.llm.licenses import scan_licenses
from pulselake.llm.lm_scoring import score_texts, train_scoring_model
from pulselake.llm.near_dedup import find_near_duplicates
from pulselake.llm.quality import score_quality, train_quality_model
from pulselake.storage.scratch import materialize, create_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold. CRC32 makes the split reproducible across engines."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under neural and unigram models trained on 90% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(10, 0)
    model = train_scoring_model(docs.filter(~held_out))
    train_tokens = F.lit(model.total).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, folder, "documents"),
        bpe.Tokenizer.from_file(),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text."""
    return ExactDeduplicator(spark, f"{folder}/documents.parquet").catch_up().verdicts()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return scan_licenses(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(3, 1)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's canonical document."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "title", "text"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, then read back each record's payload size, digest, type and revisit target."""
    archives = web_archives.write_archives(
        read_table(spark, folder, "pages"), create_scratch_folder(spark, "archives")
    )
    page_id = F.col("page_key").cast("bigint")
    records = web_archives.fetch_records(web_archives.list_records(archives)).select(
        "record_type",
        "record_id",
        "refers_to",
        page_id.alias("page_id"),
        page_id.alias("holder"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    resolved = web_archives.resolve_revisits(
        materialize(records), ["holder", "payload_bytes", "payload_digest"]
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("holder")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(4, 2)
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )
