"""Detects license notices anywhere in a text, using only DataFrame operations.

A notice is a tiny fraction of its document, so document-level MinHash signatures would not match it. Instead, texts
and templates are both split into overlapping windows. A MinHash band collision between a text window and a template
window gives a candidate template and position, which is then verified by exact shingle containment.
"""

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm.license_templates import COMMON_LICENSES, Template
from pulselake.operators.frames import add_pushdown_barrier, create_literal_df
from pulselake.operators.joins import lookup_join
from pulselake.operators.sieve import flag_candidate_matches
from pulselake.storage.scratch import materialize

# Limits the size of the broadcast index, which has one row per template word and band.
MAX_TEMPLATE_CHARACTERS = 500_000


@dataclass(frozen=True)
class WindowConfig:
    """Configures sliding windows of `shingles` shingles, each `shingle_words` words long.

    Document windows start every `stride` words. Each band holds one minhash, because the shortest notices have
    only one shingle. The number of bands is chosen so that a window with `least_similarity` to a template window
    has a false negative probability of at most `miss_chance`.
    """

    shingle_words: int = 3
    shingles: int = 4
    stride: int = 3
    miss_chance: float = 0.0002

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.shingles:
            raise ValueError(
                "windows must overlap: the stride must be positive and less than their shingles"
            )

    @property
    def least_similarity(self) -> float:
        """The lower bound on the Jaccard similarity of the best window pair, regardless of where a notice starts.

        The bound holds for a complete template, even a single-shingle one, and for any intact run of
        `shingles - stride + 1` shingles.
        """
        min_overlap = self.shingles - self.stride + 1
        return min(1 / self.shingles, min_overlap / (2 * self.shingles - min_overlap))

    @property
    def bands(self) -> int:
        return ceil(log(self.miss_chance) / log(1 - self.least_similarity))

    def shingles_of(self, words: Column) -> Column:
        """Return the shingles of a word array as strings, in order, or null if there are too few words."""
        num_shingles = F.size(words) - self.shingle_words + 1
        starts = F.when(num_shingles > 0, F.sequence(F.lit(1), num_shingles))
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(words, start, self.shingle_words), " "),
        )

    def band_keys(self, rows: DataFrame, key: str, stride: int) -> DataFrame:
        """Explode `words` into one row per window and band, with `key`, the window's `start` and its `minhash`.

        Windows and bands are rows rather than arrays so that the whole computation uses Spark code generation.
        """
        start = F.col("start")
        max_start = F.size("words") - self.shingle_words
        starts = F.explode(
            F.when(max_start >= 0, F.sequence(F.lit(0), max_start, F.lit(stride)))
        )
        word_cols = [f"word_{i}" for i in range(self.shingles + self.shingle_words - 1)]
        hashed_df = rows.withColumn("start", starts).withColumns(
            {
                name: F.xxhash64(F.get("words", start + i))
                for i, name in enumerate(word_cols)
            }
        )
        hashes = [
            F.xxhash64(*word_cols[i : i + self.shingle_words])
            for i in range(self.shingles)
        ]
        shingles = {
            f"run_{i}": F.when(start + i <= max_start, h).otherwise(hashes[0])
            for i, h in enumerate(hashes)
        }
        salts = F.array(
            *map(F.lit, random.Random(0).sample(range(2**61, 2**62), self.bands))
        )
        banded_df = hashed_df.withColumns(shingles).select(
            key, "start", *shingles, F.explode(salts).alias("salt")
        )
        minhash = F.least(
            *(F.xxhash64(F.col(name).bitwiseXOR(F.col("salt"))) for name in shingles)
        )
        return banded_df.select(key, "start", minhash.alias("minhash"))


def _extract_words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once, which Spark does not guarantee inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _create_templates_df(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    rows = [
        (template_id, *template)
        for template_id, template in enumerate(dict.fromkeys(templates))
    ]
    templates_df = create_literal_df(
        spark, {"template": "int", "license": "string", "text": "string"}, rows
    )
    return templates_df.select(
        "template", "license", _extract_words("text").alias("words")
    )


def _find_candidates(
    texts_df: DataFrame, templates: DataFrame, windows: WindowConfig
) -> DataFrame:
    """Return the candidate templates for each `row`, with their approximate start positions in `starts`."""
    index_df = windows.band_keys(templates, "template", 1).withColumnRenamed(
        "start", "offset"
    )
    probes_df = windows.band_keys(
        texts_df.select("row", _extract_words("text").alias("words")),
        "row",
        windows.stride,
    )
    hits_df = probes_df.join(F.broadcast(index_df), "minhash")
    starts_df = hits_df.groupBy("row", "template").agg(
        F.collect_set(F.col("start") - F.col("offset")).alias("starts")
    )
    shingles = F.array_distinct(windows.shingles_of(F.col("words")))
    metadata_df = templates.select(
        "template",
        "license",
        F.size("words").alias("length"),
        shingles.alias("shingles"),
    )
    candidate = F.struct("license", "length", "shingles", "starts")
    return (
        starts_df.join(F.broadcast(metadata_df), "template")
        .groupBy("row")
        .agg(F.collect_list(candidate).alias("found"))
    )


def _find_best_match(words: Column, candidate: Column, windows: WindowConfig) -> Column:
    """Return the match with the most shared shingles among a candidate's `starts`, preferring the earliest on ties."""
    # The margin allows for approximate start positions and for words inserted into the notice.
    margin = windows.shingles + F.floor(candidate["length"] / 8).cast("int")
    expected = candidate["shingles"]

    def build_match(offset: Column, span: Column, shared: Column) -> Column:
        first_word = offset + F.array_position(span, F.get(shared, 0)) - 1
        last_word = (
            offset
            + F.array_position(span, F.get(shared, F.size(shared) - 1))
            + windows.shingle_words
            - 2
        )
        return F.struct(
            (2 * F.size(shared) - F.size(expected)).alias("support"),
            (-first_word).alias("earliness"),
            F.struct(
                first_word.alias("first_word"),
                last_word.alias("last_word"),
                candidate["license"].alias("license"),
                (F.size(shared) / F.size(expected)).alias("containment"),
            ).alias("match"),
        )

    def match_near(start: Column) -> Column:
        offset = F.greatest(start - margin, F.lit(0))
        shingles = windows.shingles_of(
            F.slice(words, offset + 1, candidate["length"] + 2 * margin)
        )
        return _let(
            shingles,
            lambda span: _let(
                F.array_intersect(span, expected),
                lambda shared: build_match(offset, span, shared),
            ),
        )

    return F.array_max(F.transform(candidate["starts"], match_near))


def _resolve_overlapping_matches(verified: Column) -> Column:
    """Drop matches that overlap a match with higher support (matched shingles minus missing shingles)."""

    def suppresses(left: Column, right: Column) -> Column:
        overlap_start = F.greatest(
            left["match"]["first_word"], right["match"]["first_word"]
        )
        overlap_end = F.least(left["match"]["last_word"], right["match"]["last_word"])
        return (overlap_start <= overlap_end) & (left["support"] > right["support"])

    best_matches = F.filter(
        verified,
        lambda match: ~F.exists(verified, lambda other: suppresses(other, match)),
    )
    return F.sort_array(F.array_distinct(best_matches["match"]))


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_containment: float = 0.8,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Return one row per input row with its `key`, the sorted `licenses` found in its full text, and their `matches`.

    Words are case-insensitive runs of letters and digits. Each match has `first_word` and `last_word` (zero-based),
    `license` and `containment`: the fraction of the template's shingles found at that position, which must be at
    least `min_containment`. Only the best match per template is reported. When matches overlap, as they do for
    related licenses, the one with the highest support is kept, including ties. Only texts with a candidate template
    are shuffled.

    Texts that are null, empty or shorter than a shingle get empty arrays, and such templates never match.
    Duplicate rows and null keys are preserved. No other columns are read or returned.
    """
    texts_df = docs_df.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text")
    )
    # A hash collision only adds candidates, since each row is verified against its own text.
    texts_df = texts_df.withColumn("row", F.xxhash64("key", "text"))
    candidates_df = materialize(
        _find_candidates(
            texts_df, _create_templates_df(docs_df.sparkSession, templates), windows
        )
    )
    pruned_df = flag_candidate_matches(
        texts_df, candidates_df, ["row"], "needed"
    ).withColumn("text", F.when(F.col("needed"), F.col("text")))
    joined_df = add_pushdown_barrier(
        lookup_join(pruned_df, candidates_df, ["row"], "left").select(
            "key", "found", _extract_words("text").alias("words")
        )
    )
    best_matches = F.transform(
        "found", lambda candidate: _find_best_match(F.col("words"), candidate, windows)
    )
    verified = F.filter(
        best_matches, lambda result: result["match"]["containment"] >= min_containment
    )
    matched_df = add_pushdown_barrier(
        joined_df.select(
            "key",
            F.coalesce(_let(verified, _resolve_overlapping_matches), F.array()).alias(
                "matches"
            ),
        )
    )
    licenses = F.sort_array(F.array_distinct("matches.license"))
    return matched_df.select(
        F.col("key").alias(key), licenses.alias("licenses"), "matches"
    )
