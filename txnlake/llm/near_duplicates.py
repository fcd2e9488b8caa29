"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no
further cost. Nodes that share a band fall into the same bucket. Each node is verified against the
most central nodes in its buckets, which clusters copies of the same original in linear time. If a
bucket still spans several clusters, all nodes outside its largest cluster are verified against the
whole bucket. Bucket sizes are not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.batches import SMALL_SLICE_BYTES, Batches, column_ddl, map_slices, pack
from txnlake.llm.rows import (
    join_results,
    document_key,
    broadcast_or_salted_join,
    text_or_empty,
)
from txnlake.llm.set_links import confirmed_links
from txnlake.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from txnlake.scaling.graphs import connected_components
from txnlake.scaling.keys import first_per_key
from txnlake.sources.workspace import materialize

# Each node is compared with its most central neighbor, and with the most central node of each of
# its buckets above this size. Smaller buckets are cheap to verify exhaustively.
_LARGE_BUCKET_THRESHOLD = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets reach ``percent`` Jaccard similarity.

    Each shingle has ``shingle_words`` words, and each signature has ``bands`` bands of
    ``band_rows`` MinHash values. A pair with similarity s shares no band with a probability of
    about (1 - s ** band_rows) ** bands: by default, 3 in a million at 0.8 and 1e-14 at 0.9.
    Increase both band settings if unrelated texts are often similar, as with short shingles in a
    very large corpus. ``block_shingles`` limits memory per task and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    block_shingles: int = 100_000


def mark_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    ``kept`` is true if ``doc_id`` equals ``component_id``. Null and blank texts are never linked.
    Duplicate rows get the same result, and null ids sort last.
    """
    clusters = _cluster_documents(documents, config).select(
        "key", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )
    annotated = join_results(documents, document_key(), clusters)
    return annotated.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving the columns of ``documents``.

    Texts are joined only against keys that have rows to drop, and only duplicate rows are ranked.
    """
    clusters = _cluster_documents(documents, config).withColumn(
        "leads", F.expr("key = leader")
    )
    duplicate_keys = materialize(
        clusters.filter("NOT leads OR copies > 1").select("key", "leads")
    )
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    annotated = join_results(
        keyed, F.col("key"), duplicate_keys, duplicate_keys.count()
    )
    deduplicated = annotated.filter("leads IS NULL")
    if not duplicate_keys.filter("leads").isEmpty():
        tiebreaker = [F.xxhash64(F.col("row").cast("string"))]
        deduplicated = deduplicated.unionByName(
            first_per_key(annotated.filter("leads"), ["key"], tiebreaker)
        )
    return deduplicated.select("row.*")


def _cluster_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``copies``, ``n_shingles`` and the cluster's canonical key (``leader``) per ``key``."""
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    id_order = [F.col("key.doc_id").asc_nulls_last(), "key.text_hash"]
    sketches = materialize(_compute_sketches(texts, config))
    nodes = materialize(
        first_per_key(
            sketches.filter("n_shingles > 0"), ["digest"], id_order
        ).withColumn("node", F.monotonically_increasing_id())
    )

    labels = _label_components(texts, nodes, config)
    labeled_nodes = materialize(
        nodes.select("node", "digest", "key").join(labels, "node")
    )
    leaders = materialize(
        first_per_key(labeled_nodes, ["label"], id_order).select("label", "key")
    )
    node_leaders = broadcast_or_salted_join(
        labeled_nodes.drop("key"), leaders.toDF("label", "leader"), ["label"], ["node"]
    )
    digest_leaders = materialize(
        nodes.join(node_leaders, ["node", "digest"], "left").select(
            "digest", F.coalesce("leader", "key").alias("leader")
        )
    )
    return (
        broadcast_or_salted_join(sketches, digest_leaders, ["digest"], ["key"], "left")
        .groupBy("key", "n_shingles", F.coalesce("leader", "key").alias("leader"))
        .agg(F.count("*").alias("copies"))
    )


def _label_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that shares a bucket with another."""
    bucket_entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        bucket_entries.groupBy("bucket").count().filter("count > 1")
    )
    bucket_entries = materialize(
        broadcast_or_salted_join(
            bucket_entries, bucket_sizes, ["bucket"], ["node"], sizes=bucket_sizes
        )
    )
    # An original shares more bands with its copies than they do with each other.
    centrality = bucket_entries.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = materialize(
        nodes.select("node", "key", "n_shingles").join(centrality, "node")
    )
    shingle_sets = materialize(
        _compute_shingle_sets(texts, candidates, config)
    ).dropDuplicates(["node"])

    def verify_and_merge(
        labels: DataFrame, groups: DataFrame, probe_condition: str
    ) -> DataFrame:
        members = groups.join(labels, "node").withColumn(
            "is_probe", F.expr(probe_condition)
        )
        edges = confirmed_links(
            members, shingle_sets, config.percent, config.block_shingles
        )
        merged_labels = materialize(connected_components(edges).toDF("label", "merged"))
        return broadcast_or_salted_join(
            labels, merged_labels, ["label"], ["node"], "left"
        ).select("node", "n_shingles", F.coalesce("merged", "label").alias("label"))

    def assign_groups(
        labels: DataFrame, weight_col: str, groups_expr: Column
    ) -> DataFrame:
        """Group nodes so near-duplicates, which share most bands, are compared once per group."""
        mixed_buckets = materialize(
            _find_multi_cluster_buckets(bucket_entries, labels, weight_col)
        )
        grouped = broadcast_or_salted_join(
            bucket_entries, mixed_buckets, ["bucket"], ["node"], sizes=bucket_sizes
        ).groupBy("node")
        return grouped.agg(F.explode(groups_expr).alias("group"))

    initial_labels = candidates.drop("key").withColumn("label", F.col("node"))
    pivot = F.col("heaviest.label")
    extra_pivot = F.when(
        (F.col("count") > _LARGE_BUCKET_THRESHOLD) | (pivot == F.col("node")), pivot
    )
    pivots = F.array_union(
        F.array(F.max("heaviest")["label"]), F.collect_set(extra_pivot)
    )
    pivot_groups = assign_groups(initial_labels, "centrality", pivots)
    first_pass_labels = materialize(
        verify_and_merge(initial_labels, pivot_groups, "label = group")
    )

    cluster_sizes = materialize(
        first_pass_labels.groupBy("label").agg(F.count("*").alias("members"))
    )
    labels_with_sizes = broadcast_or_salted_join(
        first_pass_labels, cluster_sizes, ["label"], ["node"]
    )
    unresolved_groups = assign_groups(
        labels_with_sizes, "members", F.collect_set("heaviest.label")
    )
    return verify_and_merge(
        first_pass_labels, unresolved_groups, "label != group"
    ).drop("n_shingles")


def _find_multi_cluster_buckets(
    bucket_entries: DataFrame, labels: DataFrame, weight_col: str
) -> DataFrame:
    """Return buckets spanning several clusters, with the top cluster by ``weight_col`` as ``heaviest``."""
    return (
        bucket_entries.join(labels, "node")
        .groupBy("bucket")
        .agg(
            F.max(F.struct(weight_col, "label")).alias("heaviest"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit ``digest`` and LSH ``buckets`` of each text's shingle set."""

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            signatures = compute_signatures(
                shingle_sets, config.bands * config.band_rows
            )
            band_keys = compute_band_keys(signatures, config.bands).reshape(-1)
            offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * config.bands
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": pa.ListArray.from_arrays(offsets, band_keys),
                }
            )

    output_schema = f"{column_ddl(texts, 'key')}, n_shingles long, digest binary, buckets array<long>"
    return map_slices(texts, sketch_batches, output_schema, size=SMALL_SLICE_BYTES)


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute packed ``shingles`` per candidate ``node``. Sets for other texts are never stored."""

    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            packed = pack(
                np.concatenate(shingle_sets),
                np.array([len(shingles) for shingles in shingle_sets]),
            )
            yield pa.record_batch({"node": batch["node"], "shingles": packed})

    candidate_texts = join_results(
        texts, F.col("key"), candidates.select("key", "node"), candidates.count()
    )
    candidate_texts = candidate_texts.filter("node IS NOT NULL").select("node", "text")
    return map_slices(candidate_texts, shingle_batches, "node long, shingles binary")
