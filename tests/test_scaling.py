"""Tests that the skew-resistant operators match naive reference implementations."""

import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_tuples
from txnlake.scaling.frames import run_concurrently
from txnlake.scaling.gaps import find_gaps
from txnlake.scaling.graphs import connected_components
from txnlake.scaling.keys import (
    BROADCAST_ROWS,
    join_hot,
    prefilter_by_key_hash,
    top_per_key,
    semi_join,
    anti_join_deduplicated,
    without_keys_in,
)
from txnlake.scaling.overlaps import compute_set_overlaps
from txnlake.scaling.ranks import (
    compute_medians,
    quantile_rank,
    value_counts,
    get_values_at_ranks,
)
from txnlake.scaling.sequences import running_sums, with_previous


def skewed_key(rng: Random) -> int:
    return rng.choice([0, rng.randrange(30)])


def group_rows(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(rest[0] if len(rest) == 1 else tuple(rest))
    return groups


def test_finds_gaps_within_and_across_blocks(spark):
    rng = Random(1)
    centres = [-(2**62), -(2**16), 0, 2**16, 5 * 2**16, 2**40, 2**61]
    candidates = [centre + delta for centre in centres for delta in range(-4, 5)]
    rows = {(skewed_key(rng), rng.choice(candidates)) for _ in range(300)}
    rows |= {(99, 2**63 - 1), (99, 2**63 - 3), (98, -(2**63)), (98, 1 - 2**63)}
    expected = [
        (key, low + 1, high - 1, high - low - 1)
        for key, numbers in group_rows(list(rows)).items()
        for low, high in pairwise(numbers)
        if high - low > 1
    ]
    gaps_df = find_gaps(make_df(spark, rows, "key int, number long"), ["key"], "number")
    assert (
        collect_tuples(gaps_df, "key", "first_missing", "last_missing", "missing")
        == expected
    )


def test_exact_quantiles(spark):
    rng = Random(2)
    edge_values = [-1e300, -2.5, -1e-9, 0.0, 1e-300, 9.5, 9.5, 9.500001, 1e300]
    rows = [
        (skewed_key(rng), rng.choice([*edge_values, rng.uniform(9, 10)]))
        for _ in range(900)
    ]
    groups = group_rows([*rows, (99, 1.0)])
    df = make_df(spark, [*rows, (99, 1.0)], "key int, value double")

    ranks = {f"p{percent}": quantile_rank(percent, 100) for percent in (1, 50, 75, 100)}
    expected = [
        (
            key,
            *[
                group[-(-len(group) * percent // 100) - 1]
                for percent in (1, 50, 75, 100)
            ],
        )
        for key, group in groups.items()
    ]
    counts_df = value_counts(df, ["key"], "value")
    assert (
        collect_tuples(get_values_at_ranks(counts_df, ["key"], "value", ranks))
        == expected
    )
    expected_medians = [
        (key, statistics.median(group)) for key, group in groups.items()
    ]
    assert collect_tuples(compute_medians(df, ["key"], "value")) == expected_medians


@pytest.mark.parametrize("slice_rows", [1, 7, 100_000])
def test_running_sums_and_lag_are_independent_of_slice_size(spark, slice_rows):
    rng = Random(3)
    rows = [(skewed_key(rng), position, rng.randrange(10)) for position in range(400)]
    df = make_df(spark, rng.sample(rows, len(rows)), "key int, place int, value long")

    expected_sums, expected_previous = [], []
    for key, group in group_rows(rows).items():
        totals = accumulate(value for _, value in group)
        expected_sums += [
            (key, position, total) for (position, _), total in zip(group, totals)
        ]
        for index, (position, _) in enumerate(group):
            preceding = [other for other, value in group[:index] if value > 7]
            expected_previous.append(
                (key, position, preceding[-1] if preceding else None)
            )

    sums_df = running_sums(
        df, ["key"], ["place"], {"total": F.col("value")}, slice_rows
    )
    assert collect_tuples(sums_df, "key", "place", "total") == expected_sums
    lagged_df = with_previous(
        df, ["key"], ["place"], (), F.col("value") > 7, slice_rows
    )
    assert (
        collect_tuples(
            lagged_df.select("key", "place", F.col("previous.place").alias("at"))
        )
        == expected_previous
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = Random(4)
    nodes = rng.sample(range(-500, 500), 620)
    chain = nodes[:300]
    star = nodes[300:500]
    cycle = nodes[500:520]
    rest = nodes[520:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *pairwise(cycle + cycle[:1]),
    ]

    labels_df = connected_components(
        make_df(spark, edges + pairs * 2, "left long, right long")
    )
    components = group_rows(collect_tuples(labels_df, "component", "node")).values()
    assert sorted(components) == sorted(map(sorted, [chain, star, cycle, *pairs]))


@pytest.mark.parametrize("tile_sets", [4, 1024])
def test_set_overlaps_match_brute_force(spark, tile_sets):
    rng = Random(5)
    names = [*"abcdefghijklmnopqrst", "A", "", "～", "\U0001f6d2"]
    rows = {(rng.randrange(3000), rng.choice(names)) for _ in range(9000)}
    rows |= {(-1, name) for name in names}
    pair_counts = Counter(
        pair
        for group in group_rows(list(rows)).values()
        for pair in combinations(group, 2)
    )

    memberships_df = make_df(spark, rows, "member long, name string")
    overlaps_df = compute_set_overlaps(
        memberships_df, "name", "member", len(names), tile_sets
    )
    assert collect_tuples(overlaps_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_key_helpers_handle_null_keys(spark):
    df = make_df(
        spark,
        [(1, "a"), (1, "b"), (1, "c"), (2, "d"), (None, "e")],
        "key int, v string",
    )
    lookup_df = make_df(spark, [(1, "one"), (None, "none")], "key int, name string")

    top_df = top_per_key(df, ["key"], [F.desc("v")], 2)
    assert collect_tuples(top_df) == [
        (None, "e", 1),
        (1, "b", 2),
        (1, "c", 1),
        (2, "d", 1),
    ]
    assert collect_tuples(without_keys_in(df, lookup_df, ["key"])) == [(2, "d")]
    assert semi_join(df, lookup_df.union(lookup_df), ["key"]).count() == 4
    assert collect_tuples(join_hot(df, lookup_df, ["key"]), "v", "name") == [
        (v, "one") for v in "abc"
    ]


@pytest.mark.parametrize("claimed_rows, left", [(2, 1), (BROADCAST_ROWS + 1, 3)])
def test_prefilter_applies_only_within_broadcast_threshold(spark, claimed_rows, left):
    stored_df, incoming_df = (
        make_df(spark, zip(keys), "key string") for keys in ("abc", "cd")
    )
    filtered_df = prefilter_by_key_hash(stored_df, incoming_df, "key", claimed_rows)
    assert (
        filtered_df.count(),
        collect_tuples(anti_join_deduplicated(incoming_df, filtered_df, "key")),
    ) == (left, [("d",)])


def test_int_and_long_join_keys_match(spark):
    df = make_df(spark, [(1,)], "key int")
    lookup_df = make_df(spark, [(1,)], "key long")
    assert join_hot(df, lookup_df, ["key"]).count() == 1
    assert semi_join(df, lookup_df, ["key"]).count() == 1


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
