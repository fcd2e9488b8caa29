"""Tests for timestamp and money column expressions."""

import math
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql import functions as F

from tests.builders import make_df, collect_dicts, collect_tuples
from txnlake.functions import instants, money


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def apply_to_values(spark, column_fn, values, data_type: str) -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    results = collect_dicts(
        df.select("value", column_fn(F.col("value")).alias("result"))
    )
    return {row["value"]: row["result"] for row in results}


ISO_TIMESTAMP_CASES = {
    "2025-04-01": utc(2025, 4, 1),
    "2025-04-01T01:02:03": utc(2025, 4, 1, 1, 2, 3),
    "2025-04-01 01:02:03Z": utc(2025, 4, 1, 1, 2, 3),
    "2025-04-01T01:02:03+02:00": utc(2025, 3, 31, 23, 2, 3),
    "2025-04-01T01:02:03-23:30": utc(2025, 4, 2, 0, 32, 3),
    "2025-04-01T01:02:03.5Z": utc(2025, 4, 1, 1, 2, 3, 500_000),
    "2025-04-01T01:02:03.9999999999Z": utc(2025, 4, 1, 1, 2, 3, 999_999),
    "2025-03-09T02:30:00": utc(2025, 3, 9, 2, 30),
    "1969-12-31T23:59:59.25": utc(1969, 12, 31, 23, 59, 59, 250_000),
    "2024-02-29": utc(2024, 2, 29),
}
ISO_VARIANT_CASES = {
    "2025-04-01T10:00": utc(2025, 4, 1, 10),
    "2025-04-01 10:00Z": utc(2025, 4, 1, 10),
    "2025-04-01T10:00-02": utc(2025, 4, 1, 12),
    "2025-04-01T10:00+05:30": utc(2025, 4, 1, 4, 30),
    "2025-04-01T10:00:00.250000+0530": utc(2025, 4, 1, 4, 30, 0, 250_000),
    "2025-04-01T10:00:01,5": utc(2025, 4, 1, 10, 0, 1, 500_000),
    "20250401T100059Z": utc(2025, 4, 1, 10, 0, 59),
    "20250401T1000-0100": utc(2025, 4, 1, 11),
    **dict.fromkeys(
        ["20250230T100000Z", "2025-04-01T10:60", "2025-0401T10:00", "2025-04-01T1"]
    ),
}
LENIENT_TIMESTAMP_CASES = {
    "2025": utc(2025, 1, 1),
    "2025-4-1": utc(2025, 4, 1),
    " 2025-04-01T01:02:03Z\n": utc(2025, 4, 1, 1, 2, 3),
    "2025-04-01 01:02:03 Europe/Paris": utc(2025, 3, 31, 23, 2, 3),
}
INVALID_TIMESTAMP_CASES = dict.fromkeys(
    [
        None,
        "",
        "now",
        "epoch",
        "12:30:00",
        "1743465600",
        "20250401",
        "2025-02-29",
        "01/04/2025",
    ]
    + ["2025-04-01T24:00:00", "2025-04-01T01:02:60Z", "2025-04-01T01:02:03+24:00"]
)


def test_strict_timestamps(spark):
    expected = (
        ISO_TIMESTAMP_CASES
        | ISO_VARIANT_CASES
        | dict.fromkeys(LENIENT_TIMESTAMP_CASES)
        | INVALID_TIMESTAMP_CASES
    )
    assert apply_to_values(spark, instants.parse_iso, expected, "string") == expected


def test_lenient_timestamps(spark):
    expected = ISO_TIMESTAMP_CASES | LENIENT_TIMESTAMP_CASES | INVALID_TIMESTAMP_CASES
    assert (
        apply_to_values(spark, instants.parse_lenient, expected, "string") == expected
    )


def test_timestamps_are_truncated_and_formatted_in_utc(spark):
    end_of_hour_ts = utc(2025, 4, 1, 0, 59, 59, 999_999)
    pre_epoch_ts = utc(1969, 12, 31, 23, 30)

    def evaluate(column_fn) -> list:
        return list(
            apply_to_values(
                spark, column_fn, [end_of_hour_ts, pre_epoch_ts], "timestamp"
            ).values()
        )

    assert evaluate(instants.utc_date) == [date(2025, 4, 1), date(1969, 12, 31)]
    assert evaluate(instants.utc_hour) == [0, 23]
    assert evaluate(lambda column: instants.floor_timestamp(column, instants.HOUR)) == [
        utc(2025, 4, 1),
        utc(1969, 12, 31, 23),
    ]
    assert evaluate(instants.format_iso) == [
        "2025-04-01T00:59:59.999999+00:00",
        "1969-12-31T23:30:00.000000+00:00",
    ]


def compute_rounded_aggregates(spark, groups: list[list[float]]) -> list[tuple]:
    rows = [
        (group_id, amount)
        for group_id, amounts in enumerate(groups)
        for amount in amounts
    ]
    grouped = make_df(spark, rows, "group int, amount double").groupBy("group")
    result_df = grouped.agg(money.rounded_sum("amount"), money.rounded_mean("amount"))
    return [row[1:] for row in collect_tuples(result_df.toDF("group", "sum", "mean"))]


def test_money_rounding_matches_decimal_half_up(spark):
    rng = Random(0)
    groups = [[1.005], [2.675], [0.01, 0.02]]
    groups += [
        [rng.randrange(1, 10**6) * 5 / 1000 for _ in range(4)] for _ in range(200)
    ]

    def round_to_cents(value: Decimal) -> float:
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    sums = [sum(Decimal(str(amount)) for amount in group) for group in groups]
    expected = [
        (round_to_cents(total), round_to_cents(total / len(group)))
        for total, group in zip(sums, groups)
    ]
    assert compute_rounded_aggregates(spark, groups) == expected


def test_non_finite_and_overflowing_amounts_propagate(spark):
    infinite, overflow, nan = compute_rounded_aggregates(
        spark, [[1.0, math.inf], [9e19, 9e19], [1.0, math.nan]]
    )
    assert (infinite, overflow) == ((math.inf, math.inf), (1.8e20, 9e19))
    assert all(map(math.isnan, nan))


def test_revenues_are_compared_with_a_tolerance(spark):
    matching_pairs = [(1.0, 1.00005), (math.nan, math.nan), (math.inf, math.inf)]
    differing_pairs = [
        (1.0, 1.001),
        (1.0, math.nan),
        (math.inf, math.nan),
        (1.0, math.inf),
    ]
    pairs_df = make_df(
        spark, matching_pairs + differing_pairs, "left double, right double"
    )
    results = pairs_df.select(
        money.revenues_differ(F.col("left"), F.col("right"))
    ).collect()
    assert [differs for (differs,) in results] == [False] * 3 + [True] * 4
