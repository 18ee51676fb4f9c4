"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import annotate, map_batches, iter_slices, sanitise_text
from pulselake.storage.scratch import staged

UNDETERMINED = "und"
# Limit on languages * buckets: 256 MB of log-probabilities, or 512 languages at the default number of buckets.
MAX_MODEL_CELLS = 2**26

_LANGUAGES_PER_FLUSH = 64
_CHARACTERS_PER_BLOCK = 2**16
_SPACE = np.uint32(ord(" "))
_TEXT_START = np.uint32(0)
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Ngrams:
    """Hashes character n-grams of length 1 to `longest` into `2 ** bits` buckets."""

    longest: int = 4
    bits: int = 17

    def __post_init__(self) -> None:
        if self.longest < 2 or not 1 <= self.bits <= 24:
            raise ValueError("longest must be at least 2, and bits from 1 to 24")

    def blocks(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse text-by-bucket matrix in bounded-size blocks of (row indices, row offsets, buckets).

        A long text spans multiple blocks. Row offsets are in characters; `buckets` has one row per n-gram length.
        """
        codes, offsets = self._letters(texts)
        padding = self.longest - 1
        for start in range(padding, len(codes), _CHARACTERS_PER_BLOCK):
            end = min(start + _CHARACTERS_PER_BLOCK, len(codes))
            hashes = np.zeros(end - start, np.uint32)
            buckets = np.empty((self.longest, end - start), np.intp)
            for lag in range(self.longest):
                hashes = (
                    hashes ^ (hashes >> np.uint32(15)) ^ codes[start - lag : end - lag]
                ) * _MULTIPLIER
                buckets[lag] = hashes >> np.uint32(32 - self.bits)
            buckets[:, codes[start:end] == _TEXT_START] = self.unused_bucket
            rows = np.arange(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            yield rows, np.maximum(offsets[rows] - start, 0), buckets

    @property
    def unused_bucket(self) -> int:
        """The index of an extra, zero-weight bucket reserved for the padding between texts."""
        return 2**self.bits

    def _letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercase code points and text offsets, collapsing each run of digits and punctuation to a space."""
        padded = [
            f"{' ' * self.longest}{text} " for text in pc.utf8_lower(texts).to_pylist()
        ]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        codes = np.where(
            (codes < ord("a")) | ((codes > ord("z")) & (codes < ord("À"))),
            _SPACE,
            codes,
        )
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        codes[(np.cumsum(lengths) - lengths)[:, None] + np.arange(self.longest - 1)] = (
            _TEXT_START
        )
        is_space = codes == _SPACE
        codes = codes[~(is_space & np.roll(is_space, 1))]
        return codes, np.flatnonzero(codes == _TEXT_START)[:: self.longest - 1]


@dataclass(frozen=True)
class LanguageModel:
    """Holds the sorted languages, their log priors, and log P(bucket | language) with one row per language."""

    ngrams: Ngrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return P(language | text), with one row per text."""
        scores = np.zeros((len(texts), len(self.languages)))
        for rows, offsets, buckets in self.ngrams.blocks(texts):
            for lang_idx, weights in enumerate(self.log_probabilities):
                scores[rows, lang_idx] += np.add.reduceat(
                    weights.take(buckets).sum(axis=0), offsets, dtype=np.float64
                )
        # Each character is counted once per n-gram length, so scale the log-likelihoods to avoid overconfidence.
        log_joint = scores / self.ngrams.longest + self.log_priors
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}")


def _count_ngram_buckets(labelled_df: DataFrame, ngrams: Ngrams) -> DataFrame:
    """Count n-grams per language and bucket, storing the document count in the unused bucket."""

    def flush_counts(counts: dict[str, np.ndarray]) -> Iterator[tuple]:
        while counts:
            language, bucket_counts = counts.popitem()
            nonzero_buckets = np.flatnonzero(bucket_counts)
            yield pa.repeat(
                language, len(nonzero_buckets)
            ), nonzero_buckets, bucket_counts[nonzero_buckets]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            has_letter = _has_letter(batch["text"])
            for language in batch["language"].filter(has_letter).unique().to_pylist():
                texts = batch["text"].filter(
                    pc.and_(has_letter, pc.equal(batch["language"], language))
                )
                bucket_counts = counts.setdefault(
                    language, np.zeros(ngrams.unused_bucket + 1, np.int64)
                )
                doc_count = bucket_counts[-1] + len(texts)
                for batch_slice in iter_slices(texts):
                    for _, _, buckets in ngrams.blocks(texts[batch_slice]):
                        bucket_counts += np.bincount(
                            buckets.ravel(), minlength=len(bucket_counts)
                        )
                bucket_counts[-1] = doc_count
                if len(counts) >= _LANGUAGES_PER_FLUSH:
                    yield from flush_counts(counts)
        yield from flush_counts(counts)

    partial_df = map_batches(
        labelled_df,
        {"language": "string", "bucket": "int", "count": "bigint"},
        count_partition,
    )
    return partial_df.groupBy("language", "bucket").agg(F.sum("count").alias("count"))


def train_language_model(
    docs_df: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    ngrams: Ngrams = Ngrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on all n-grams of the labelled texts. Each task emits one count per language and bucket.

    Rows with no label or no letters are ignored, and duplicate rows are each counted. If no valid rows remain,
    the model has no languages. Raises ValueError if the model would exceed `MAX_MODEL_CELLS`.
    """
    labelled_df = docs_df.select(
        sanitise_text(text).alias("text"), F.col(label).cast("string").alias("language")
    )
    max_langs = MAX_MODEL_CELLS // ngrams.unused_bucket
    with staged(
        _count_ngram_buckets(labelled_df.filter(F.isnotnull("language")), ngrams)
    ) as counts_df:
        doc_counts_df = (
            counts_df.filter(F.col("bucket") == ngrams.unused_bucket)
            .select("language", "count")
            .limit(max_langs + 1)
        )
        doc_counts = dict(sorted(doc_counts_df.collect()))
        if len(doc_counts) > max_langs:
            raise ValueError(
                f"{label} has over {max_langs} values; use fewer bits per n-gram"
            )
        ngram_counts = counts_df.filter(
            F.col("bucket") < ngrams.unused_bucket
        ).toArrow()
    matrix = np.zeros((len(doc_counts), ngrams.unused_bucket + 1), np.float32)
    row_indices = pc.index_in(
        ngram_counts["language"], pa.array(list(doc_counts), pa.string())
    )
    matrix[row_indices.to_numpy(), ngram_counts["bucket"].to_numpy()] = ngram_counts[
        "count"
    ].to_numpy()
    for row in matrix[:, :-1]:
        row[:] = np.log(
            (row + smoothing) / (row.sum(dtype=np.float64) + smoothing * len(row))
        )
    priors = np.array(list(doc_counts.values()), float) / max(
        sum(doc_counts.values()), 1
    )
    return LanguageModel(ngrams, list(doc_counts), np.log(priors), matrix)


def identify_language(
    docs_df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and `score`, its posterior probability.

    Texts that are null, empty or contain no letters get `und` and 0, as do all texts if the model has no
    languages. Ties resolve to the first language in ascending order. Rows are classified independently, so
    duplicates and null ids are preserved. Existing columns with the two output names are overwritten; all
    others are kept.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> tuple:
        if not model_bc.value.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        probs = model_bc.value.posteriors(texts)
        has_letter = _has_letter(texts)
        labels = pa.array(model_bc.value.languages).take(probs.argmax(axis=1))
        return pc.if_else(has_letter, labels, UNDETERMINED), pc.if_else(
            has_letter, pa.array(probs.max(axis=1)), 0.0
        )

    return annotate(
        docs_df,
        sanitise_text(text),
        {"lang_pred": "string", "score": "double"},
        predict,
    )
