"""Near-duplicate clustering using MinHash LSH with tensored banding.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share a table key are candidates. A key is generated only if both its halves also occur in other nodes.
3. Candidate pairs are verified on the texts' actual shingles, and the resulting edges define connected components.

Small buckets are compared pairwise. In a large bucket, each member is compared only with the first, which resolves
a large cluster of near-duplicates in linear time. If its members still span multiple components, as happens when
many documents share a passage, an exact prefix filter finds the remaining edges. No bucket is truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.arrays import to_list_array
from pulselake.llm.batches import annotate, map_batches, sanitise_text
from pulselake.llm.minhash import TensoredBands, hash_shingles, build_shingle_set
from pulselake.operators.components import connected_components
from pulselake.operators.frames import add_pushdown_barrier, union_by_name
from pulselake.operators.joins import lookup_join
from pulselake.operators.sieve import split_candidate_matches
from pulselake.storage.scratch import IterationCheckpointer, materialize, staged

_PIVOT_GROWTH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 75

    def holds(self, text_a: bytes, text_b: bytes) -> bool:
        set_a = build_shingle_set(text_a, self.shingle_words)
        set_b = build_shingle_set(text_b, self.shingle_words)
        overlap = len(set_a & set_b)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(set_a) + len(set_b) - overlap
        )


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, bands: TensoredBands
) -> DataFrame:
    def compute_batch_signatures(batch: pa.Array) -> tuple:
        hashes, sizes = hash_shingles(batch, similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(text_hashes)
            for text_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
        return (
            sizes,
            digests,
            to_list_array(
                bands.half_keys(hashes, sizes).ravel(), (sizes > 0) * bands.collections
            ),
        )

    signature_schema = {"size": "bigint", "digest": "binary", "halves": "array<bigint>"}
    return annotate(
        texts, sanitise_text("text"), signature_schema, compute_batch_signatures
    ).drop("text")


def _explode_pairs(df: DataFrame, column: str) -> DataFrame:
    """Explode a short sorted array column into all unordered pairs of its elements, as `one` and `other`."""
    exploded = df.select("*", F.posexplode(column).alias("place", "one"))
    later_elements = F.explode(F.slice(column, F.col("place") + 2, F.size(column)))
    return exploded.withColumn("other", later_elements).drop(column, "place")


def _find_shared_half_keys(signatures: DataFrame) -> DataFrame:
    """Return the nodes that share at least two half keys with other nodes, with those keys in `halves`."""
    half_keys = signatures.select("node", "size", F.explode("halves").alias("half"))
    shared_keys = materialize(
        half_keys.groupBy("half").count().filter(F.col("count") > 1).select("half")
    )
    candidates, _ = split_candidate_matches(half_keys, shared_keys, ["half"])
    by_node = lookup_join(candidates, shared_keys, ["half"], "left_semi").groupBy(
        "node", "size"
    )
    return by_node.agg(F.sort_array(F.collect_set("half")).alias("halves")).filter(
        F.size("halves") > 1
    )


def _get_bucket_members(halves: DataFrame) -> DataFrame:
    """Return one row per node and shared LSH `bucket`, with the bucket's `first` node and number of `members`."""
    keyed = _explode_pairs(halves, "halves").select(
        F.xxhash64("one", "other").alias("bucket"), "node", "size"
    )
    bucket_stats = keyed.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("members")
    )
    return lookup_join(keyed, bucket_stats.filter(F.col("members") > 1), ["bucket"])


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each bucket's first node (`one`) with every `other` member, deduplicating across hash tables."""
    leaves = members.filter(F.col("node") != F.col("first"))
    return leaves.select(
        F.col("first").alias("one"), F.col("node").alias("other")
    ).distinct()


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`one`, `other`) pairs that meet the similarity threshold.

    Work is partitioned by `other`, so `one` can be a high-degree node.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            text_pairs = zip(batch["one_text"], batch["other_text"], strict=True)
            is_match = pa.array(
                [similarity.holds(a.as_py(), b.as_py()) for a, b in text_pairs],
                pa.bool_(),
            )
            yield batch["one"].filter(is_match), batch["other"].filter(is_match)

    edge_schema = dict(pairs.select("one", "other").dtypes)
    for endpoint in edge_schema:
        text_bytes = sanitise_text("text").cast("binary").alias(f"{endpoint}_text")
        pairs = lookup_join(
            pairs, texts.select(F.col("node").alias(endpoint), text_bytes), [endpoint]
        )
    return map_batches(pairs, edge_schema, verify_pairs)


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `root`, the minimum node id in each row's current component."""
    return lookup_join(rows.drop("root"), roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _get_prefix_bucket_members(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket nodes by shingle so that any two matching nodes in different components share a bucket.

    This is the prefix and position filter of Xiao et al., "Efficient similarity joins for near duplicate
    detection" (2008). With shingles in ascending frequency order, the overlap of two nodes is bounded by the length
    of either suffix starting at their first common shingle. That gives `reach`, the largest set size a node can
    match when this shingle is the first they have in common.
    """

    def compute_shingles(batch: pa.Array) -> tuple:
        hashes, sizes = hash_shingles(batch, similarity.shingle_words)
        return sizes, to_list_array(hashes.view(np.int64), sizes)

    shingled = annotate(
        texts,
        sanitise_text("text"),
        {"size": "bigint", "shingles": "array<bigint>"},
        compute_shingles,
    )
    index = shingled.select(
        "node", "root", "size", F.explode("shingles").alias("bucket")
    )
    stats = index.groupBy("bucket").agg(
        F.count("*").alias("holders"), (F.min("root") < F.max("root")).alias("mixed")
    )
    cross_component = lookup_join(
        index, stats.filter("mixed").drop("mixed"), ["bucket"]
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node", "size").orderBy(F.desc("holders"), F.desc("bucket"))
    )
    min_percent = similarity.min_percent
    max_match_size = F.floor(
        suffix_length.cast("bigint") * (100 + min_percent) / min_percent
    ) - F.col("size")
    members = cross_component.select(
        "bucket", "node", "root", "size", max_match_size.alias("reach")
    )
    return members.filter(100 * F.col("reach") >= min_percent * F.col("size"))


def _with_pivots(members: DataFrame, num_pivots: int) -> DataFrame:
    """Return the members of unresolved buckets, flagging about `num_pivots` per bucket as `is_pivot`.

    Any undiscovered edge has an endpoint outside the bucket's largest component and an endpoint with
    `size <= reach`. Pivots are sampled from the smaller of those two groups, so a bucket is resolved once that
    group is exhausted.
    """
    is_core = F.col("size") <= F.col("reach")
    components = members.groupBy("bucket", "root").agg(
        F.count("*").alias("nodes"), F.count_if(is_core).alias("core")
    )
    bucket_stats = components.groupBy("bucket").agg(
        F.max_by("root", F.struct("nodes", "root")).alias("largest"),
        (F.sum("nodes") - F.max("nodes")).alias("outside"),
        F.sum("core").alias("core"),
    )
    is_eligible = F.when(
        F.col("outside") <= F.col("core"), F.col("root") != F.col("largest")
    ).otherwise(is_core)
    is_sampled = (
        F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40 * F.least("outside", "core")
        < num_pivots
    )
    unresolved = lookup_join(
        members, bucket_stats.filter(F.least("outside", "core") > 0), ["bucket"]
    )
    return unresolved.select(
        *members.columns, (is_eligible & is_sampled).alias("is_pivot")
    )


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    pivots = members.filter("is_pivot").select(
        "bucket", F.struct("node", "root", "size", "reach").alias("pivot")
    )
    size_filter = (F.col("size") <= F.col("pivot.reach")) & (
        F.col("pivot.size") <= F.col("reach")
    )
    dedup_filter = ~F.col("is_pivot") | (F.col("pivot.node") < F.col("node"))
    pairs = members.join(pivots, "bucket").filter(
        (F.col("root") != F.col("pivot.root")) & size_filter & dedup_filter
    )
    return pairs.select(
        F.col("pivot.node").alias("one"), F.col("node").alias("other")
    ).distinct()


def _resolve_large_buckets(
    star_edges: DataFrame,
    texts: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return `roots` updated with all matches among nodes (`other`) that share a centre (`one`) in `star_edges`."""
    leaves = add_pushdown_barrier(
        _with_roots(star_edges.withColumnRenamed("other", "node"), roots)
    )
    mixed_stars = (
        leaves.groupBy("one")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = materialize(
        lookup_join(leaves, mixed_stars, ["one"], "left_semi")
        .select("node", "root")
        .distinct()
    )
    if unresolved.isEmpty():
        return roots
    checkpointer = IterationCheckpointer(texts.sparkSession, "crowds")
    num_pivots = _PIVOT_GROWTH
    members = checkpointer.advance(
        _get_prefix_bucket_members(lookup_join(texts, unresolved, ["node"]), similarity)
    )
    while not (
        members := checkpointer.advance(_with_pivots(members, num_pivots))
    ).isEmpty():
        with staged(
            _confirmed(_build_pivot_pairs(members), texts, similarity)
        ) as edges:
            if not edges.isEmpty():
                roots = connected_components(
                    union_by_name(edges, roots.toDF("one", "other")), "one", "other"
                )
        members = _with_roots(
            members.filter(~F.col("is_pivot")).drop("is_pivot"), roots
        )
        num_pivots *= _PIVOT_GROWTH
    return roots


def _resolve_components(
    signatures: DataFrame,
    copies: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    crowd: int,
) -> DataFrame:
    """Return the `root` of every `node` that is not its component's minimum. `copies` holds already known edges."""
    with (
        staged(_find_shared_half_keys(signatures)) as half_keys,
        staged(_get_bucket_members(half_keys)) as members,
        staged(split_candidate_matches(texts, members, ["node"])[0]) as member_texts,
        staged(
            _build_star_edges(members.filter(F.col("members") >= crowd))
        ) as star_edges,
    ):
        small_buckets = members.filter(F.col("members") < crowd).groupBy("bucket")
        node_lists = small_buckets.agg(
            F.sort_array(F.collect_set("node")).alias("nodes")
        ).select("nodes")
        pairs = union_by_name(
            _explode_pairs(node_lists, "nodes"), star_edges
        ).distinct()
        roots = connected_components(
            union_by_name(copies, _confirmed(pairs, member_texts, similarity)),
            "one",
            "other",
        )
        return _resolve_large_buckets(star_edges, member_texts, roots, similarity)


def find_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    bands: TensoredBands = TensoredBands(),
    crowd: int = 8,
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum key in the connected component, and the row with that key is kept. There are no
    false positives. With the defaults, the false negative probability is 4 in 100,000 for a pair exactly at the
    threshold and 5 in a billion at 85 percent similarity; see `TensoredBands.miss_probability`. Buckets with at
    least `crowd` nodes use the large-bucket strategy, which affects performance but not the result.

    A text that is null or has no words has no shingles and never matches. Rows that share a key are treated as one
    document, which matches whenever any of its texts does. A row with a null key never matches; it has a null
    `component_id` and is kept. No other column is read or returned, and empty input produces no rows.
    """
    texts = docs.select(
        F.col(key).alias("node"), F.col(text).cast("string").alias("text")
    )
    signatures = materialize(_compute_signatures(texts, similarity, bands))
    matchable = signatures.filter((F.col("size") > 0) & F.isnotnull("node"))
    by_signature = matchable.groupBy("digest", "size", "halves")
    with staged(
        by_signature.agg(F.min("node").alias("node"), F.count("*").alias("holders"))
    ) as unique_signatures:
        duplicate_digests = unique_signatures.filter(F.col("holders") > 1).select(
            "digest", F.col("node").alias("one")
        )
        duplicates = lookup_join(
            matchable.select("digest", F.col("node").alias("other")),
            duplicate_digests,
            ["digest"],
        )
        roots = _resolve_components(
            unique_signatures, duplicates.drop("digest"), texts, similarity, crowd
        )
    return _with_roots(signatures.select("node", "size"), roots).select(
        F.col("node").alias(key),
        F.col("size").alias("n_shingles"),
        F.col("root").alias("component_id"),
        F.col("root").eqNullSafe(F.col("node")).alias("kept"),
    )
