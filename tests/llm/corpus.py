"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm.bpe import SPLIT_PATTERN, Tokenizer
from tests.feeds import make_df

DOCUMENTS = {"doc_id": "bigint", "text": "string"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "42 !?",
    "\0",
    "Ünï çödé İ ẞ 中文 😀  ",
    "A  b\tC\n\nd ",
]
SYLLABLES = {
    "en": "th er on an ing tion ed ly wh st".split(),
    "de": "sch ei ung keit ch ü ver tz pf ä".split(),
    "fi": "aa kk uu lä ii nen ssa yö tt ää".split(),
}


def generate_words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, lines: int, language: str = "en") -> str:
    return "\n".join(
        " ".join(generate_words(rng, rng.randint(8, 25), language)).capitalize() + "."
        for _ in range(lines)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, DOCUMENTS, rows).repartition(num_partitions)


def make_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and temporary columns, plus one that needs quoting."""
    return df.withColumns(
        dict.fromkeys([*column_names, "_result", "row", "key", "a.b"], F.lit("clash"))
    )


def find_python_plan_nodes(plan: str) -> list[str]:
    """Return the query plan nodes that run Python on the executors."""
    return [
        line
        for line in plan.splitlines()
        if any(keyword in line for keyword in ("Python", "Pandas", "Arrow"))
    ]


def tiktoken_encoder(
    tokenizer: Tokenizer, pattern: str = SPLIT_PATTERN
) -> Callable[[str], list[int]]:
    """Build a tiktoken encoder with the same vocabulary, for use as an independent reference."""
    ranks = tokenizer.vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
