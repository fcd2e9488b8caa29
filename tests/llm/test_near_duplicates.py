"""Tests for SuperMinHash, and for near-duplicate clusters against a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_and_check_rows,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.measuring import measure_shuffle_write
from txnlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from txnlake.llm.set_bounds import sifted
from txnlake.llm.set_links import confirmed_links
from txnlake.llm.superminhash import compute_signatures
from txnlake.sources.workspace import materialize


def make_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(rows: list[tuple], width: int) -> dict[tuple, tuple]:
    shingle_sets = {row: make_shingles(row[1], width) for row in rows}
    clusters = {row: {row} for row in rows}
    for (left, left_set), (right, right_set) in combinations(shingle_sets.items(), 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    ids = {
        row: [doc_id for doc_id, _ in clusters[row] if doc_id is not None]
        for row in rows
    }
    return {row: (len(shingle_sets[row]), min(ids[row], default=None)) for row in rows}


def test_clusters_match_brute_force_when_groups_are_split_into_blocks(
    spark, without_broadcasts
):
    rng = random.Random(0)
    numbered_words = [f"w{n}" for n in range(200)]
    texts = [
        replace_random_words(generate_text(5, 100), n, rng.randrange(1, 9))
        for n in range(150)
    ]
    chain = [generate_text(6, 100)]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], step, 4))
    texts += (
        chain
        + [generate_text(7, 30)] * 600
        + [generate_text(n, 50) for n in range(100, 140)]
    )
    texts += [
        " ".join(numbered_words[a:b])
        for a, b in ((0, 11), (0, 9), (100, 200), (100, 180))
    ]
    texts += ["ONE", "One two", "one\nTWO", "É", "é", "", None]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(-100), (None, chain[3])]

    input_df = make_documents_df(spark, rows).withColumn("kept", F.lit("old"))
    result = mark_near_duplicates(
        input_df, SimilarityConfig(shingle_words=2, block_shingles=3000)
    )
    expected = brute_force_clusters(rows, 2)
    for row in collect_and_check_rows(result, rows):
        assert (row.n_shingles, row.component_id) == expected[row.doc_id, row.text]
        assert row.kept == (row.doc_id == row.component_id)


def test_pivots_cluster_copies_similar_only_to_their_original(spark, monkeypatch):
    candidate_counts = []

    def confirmed_links_spy(members_df, *args):
        candidate_counts.append(members_df.count())
        return confirmed_links(members_df, *args)

    monkeypatch.setattr(
        "txnlake.llm.near_duplicates.confirmed_links", confirmed_links_spy
    )
    rows = [
        (n, replace_random_words(generate_text(8, 150), n, 3)) for n in range(2000)
    ] + [(2000, generate_text(8, 150))]
    result = mark_near_duplicates(make_documents_df(spark, rows))
    assert {row.component_id for row in collect_and_check_rows(result, rows)} == {0}
    pivot_pass_count, bucket_pass_count = candidate_counts
    assert (
        pivot_pass_count < SimilarityConfig.bands * len(rows) and bucket_pass_count == 0
    )


def test_dropping_few_duplicates_does_not_shuffle_other_texts(spark):
    originals = [(n, generate_text(n, 300)) for n in range(200)] + [
        (None, generate_text(200, 300)),
        (201, None),
    ]
    duplicates = [
        (300, replace_random_words(originals[0][1], 0, 1)),
        originals[1],
        *originals[-2:],
    ]
    deduplicated_df = drop_near_duplicates(
        materialize(make_documents_df(spark, originals + duplicates))
    )
    actual = []
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: actual.extend(deduplicated_df.collect())
    )
    assert sorted(repr((row.doc_id, row.text)) for row in actual) == sorted(
        map(repr, originals)
    )
    assert shuffle_bytes < sum(len(text or "") for _, text in originals) / 10


def make_templated_text(doc_id: int, n_unique_words: int) -> str:
    return " ".join(
        [
            generate_text(9, 84),
            *(f"w{doc_id}x{index}" for index in range(n_unique_words)),
        ]
    )


@pytest.fixture
def probe_counts(monkeypatch) -> list[int]:
    """Record the number of probes before and after each pruning pass."""
    counts = []

    def pruning_spy(members_df, *args):
        pruned_df = sifted(members_df, *args)
        counts.extend(df.filter("is_probe").count() for df in (members_df, pruned_df))
        return pruned_df

    monkeypatch.setattr("txnlake.llm.set_links.sifted", pruning_spy)
    return counts


def test_skips_comparing_texts_that_share_only_a_template(spark, probe_counts):
    rows = [(n, make_templated_text(n, 8 + n % 25)) for n in range(600)]
    result = mark_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_shingles=500)
    )
    expected = brute_force_clusters(rows, 5)
    for row in collect_and_check_rows(result, rows):
        assert (row.n_shingles, row.component_id) == expected[row.doc_id, row.text]
    n_unlinked = sum(component_id != 0 for _, component_id in expected.values())
    assert probe_counts == [n_unlinked, 0]


def test_pruning_keeps_a_probe_in_every_similar_pair(spark, without_broadcasts):
    rng = random.Random(0)
    members = []
    shingle_sets = {}
    for node in range(400):
        group = node % 4
        common = rng.sample(range(80), 80 - rng.randrange(1 + 3 * group))
        # Occasionally make two nodes share elements outside the common pool too.
        source_node = node - 4 * (rng.random() < 0.1 * group)
        shingle_sets[node] = {
            *common,
            *(1000 * (source_node + 5) + n for n in range(rng.randrange(7, 26))),
        }
        label = group if rng.random() < 0.25 * group else node
        members.append((group, node, label, len(shingle_sets[node]), label != group))
    packed_sets = [
        (node, np.array(sorted(shingles), np.uint64).tobytes())
        for node, shingles in shingle_sets.items()
    ]
    schema = "group long, node long, label long, n_shingles long, is_probe boolean"
    members_df = spark.createDataFrame(members, schema)
    pruned_df = sifted(
        members_df, spark.createDataFrame(packed_sets, "node long, shingles binary"), 80
    )
    is_probe = {row.node: row.is_probe for row in pruned_df.collect()}

    similarities = {
        (left, right): 100
        * len(shingle_sets[left] & shingle_sets[right])
        / len(shingle_sets[left] | shingle_sets[right])
        for (left_group, left, left_label, *_), (
            right_group,
            right,
            right_label,
            *_,
        ) in combinations(members, 2)
        if left_group == right_group and left_label != right_label
    }
    similar_pairs = [pair for pair, percent in similarities.items() if percent >= 80]
    assert 80 in similarities.values()
    assert all(is_probe[left] | is_probe[right] for left, right in similar_pairs)
    assert sum(is_probe.values()) < members_df.filter("is_probe").count() / 2


def test_single_element_gives_each_slot_a_distinct_rank():
    (signature,) = compute_signatures([np.array([7], np.uint64)], 300)
    assert sorted(signature >> 32) == list(range(300))


def test_early_termination_preserves_minima_over_all_elements():
    hashes = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    sets = [hashes[:size] for size in (2, 0, 30, 900)]
    singleton_signatures = compute_signatures(np.split(hashes, 900), 64)
    for elements, signature in zip(sets, compute_signatures(sets, 64)):
        assert (
            signature
            == singleton_signatures[: len(elements)].min(axis=0, initial=2**64 - 1)
        ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pools = np.random.default_rng(0).integers(2**64, size=(600, 40), dtype=np.uint64)
    left, right = (
        compute_signatures(list(subsets), 128)
        for subsets in (pools[:, :30], pools[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128
