"""Converts raw documents to training token ids: language filtering, deduplication, decontamination, tokenisation.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import bpe
from pulselake.llm.decontamination import find_contamination
from pulselake.llm.exact_dedup import ExactDeduplicator
from pulselake.llm.language_id import (
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from pulselake.llm.near_dedup import find_near_duplicates
from pulselake.llm.queries import read_table
from pulselake.operators.sieve import exclude_keys
from pulselake.storage.scratch import IterationCheckpointer, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.3


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct so that operator output cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified.

    This covers text that is null, empty, has no letters or scores below `MIN_LANGUAGE_SCORE` for every language.
    The model is trained on the input's `lang` labels. If there are no labels, every document containing a letter
    is kept. Duplicate rows and null ids get no special handling.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_language(_wrap_rows(docs), model).filter(is_identified).select("row.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id.

    Null and empty text compare equal, null ids sort last, and identical rows are reduced to one.
    """
    return ExactDeduplicator.of_rows(docs).catch_up().kept_rows()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, using a shingle similarity threshold of 75 percent.

    Rows with a null id or no words are kept. Rows with the same id are kept or dropped together.
    """
    duplicate_ids = materialize(
        find_near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    )
    return exclude_keys(docs, duplicate_ids, ["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5 percent of the text overlaps with the `benchmark` table.

    Documents with null or empty text are kept. Duplicate rows and null ids get no special handling.
    """
    flagged_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids` and `n_tokens`, and whether the ids decode to the original text.

    Null or empty text has no tokens and counts as a successful round trip.
    """
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), bpe.Tokenizer.from_file(), with_decoded=True
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("bigint")
    return encoded_df.select(
        "doc_id",
        "token_ids",
        n_tokens.alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    checkpointer = IterationCheckpointer(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
