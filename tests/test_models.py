"""Tests that the models beat simple baselines on holdout payments and handle edge cases."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import (
    ts_at,
    collect_column,
    collect_dicts,
    make_silver_df,
    make_silver_row,
    collect_tuples,
)
from tests.odd_tables import generate_edge_case_tables, write_tables
from txnlake.models.anomalies import AnomalyModel
from txnlake.models.forecast import forecast_volume
from txnlake.models.recommendations import recommend_merchants
from txnlake.models.segments import segment_customers
from txnlake.operators.networks import get_customer_merchant_pairs
from txnlake.plans import learning, streams
from txnlake.plans.learning import HOLDOUT_START
from txnlake.sources.dataset import Dataset


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def merchants_by_customer(silver_df: DataFrame) -> dict[int, set[str]]:
    merchants = defaultdict(set)
    for customer_id, merchant in collect_tuples(get_customer_merchant_pairs(silver_df)):
        merchants[customer_id].add(merchant)
    return merchants


@pytest.fixture(scope="module")
def odd_past(tmp_path_factory) -> str:
    """Write the edge-case tables with the holdout payments masked, and return their path."""
    rows = generate_edge_case_tables()["stored_silver"]
    train_rows = [row for row in rows if row["event_ts"] < HOLDOUT_START]
    # A holdout row can be a transaction's first version; dropping it would change deduplication.
    masked_rows = [
        row | {"amount": float("nan"), "merchant": None}
        for row in rows
        if row not in train_rows
    ]
    return write_tables(
        tmp_path_factory.mktemp("past"), stored_silver=train_rows + masked_rows
    )


def test_dispute_scores_rank_disputed_payments_higher(spark, large_data):
    scores_pdf = to_pandas(learning.dispute_scores(spark, large_data))
    assert scores_pdf["score"].between(0, 1).all()
    labelled_pdf = scores_pdf.dropna(subset="disputed")
    is_disputed = labelled_pdf["disputed"].astype(bool)
    ranks = labelled_pdf["score"].rank()
    roc_auc = (ranks[is_disputed].mean() - (is_disputed.sum() + 1) / 2) / (
        ~is_disputed
    ).sum()
    assert roc_auc >= 0.70


def test_dispute_scores_have_no_label_leakage(spark, odd_data, tmp_path):
    scores = dict(
        collect_tuples(
            learning.dispute_scores(spark, odd_data), "transaction_id", "score"
        )
    )
    assert scores and all(0 < score < 1 for score in scores.values())
    tables = generate_edge_case_tables()
    for label in tables["dispute_labels"]:
        label["disputed"] ^= label["transaction_id"] in scores
    rescored_df = learning.dispute_scores(spark, write_tables(tmp_path, **tables))
    assert dict(
        collect_tuples(rescored_df, "transaction_id", "score")
    ) == pytest.approx(scores)


def test_segments_cluster_tightly_around_centroids(spark, medium_data):
    customers_pdf = to_pandas(learning.customer_segments(spark, medium_data))
    features = np.log(customers_pdf[["transactions", "mean_amount"]]).assign(
        idle=customers_pdf["idle_days"]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]

    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(features)), customers_pdf["segment"]]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.55 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("amounts", [[5.0] * 3, [5.0] * 300 + [5.01, 5.02, 900.0]])
def test_segment_count_matches_distinct_feature_vectors_up_to_k(spark, amounts):
    rows = [
        make_silver_row(n, customer_id=n, amount=amount)
        for n, amount in enumerate(amounts)
    ]
    segments = collect_column(segment_customers(make_silver_df(spark, rows)), "segment")
    assert (len(segments), len(set(segments))) == (len(amounts), len(set(amounts)))


def test_forecast_beats_mean_baseline(spark, medium_data):
    forecast_pdf = to_pandas(learning.hourly_volume_forecast(spark, medium_data))
    assert set(forecast_pdf.groupby("kafka_partition").size()) == {168}
    squared_errors = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf["actual"], axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors["forecast"] < squared_errors["baseline"]


def test_forecast_halves_baseline_error_on_large_dataset(spark, large_data):
    forecast_pdf = to_pandas(learning.hourly_volume_forecast(spark, large_data))
    squared_errors = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf["actual"], axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors["forecast"] <= squared_errors["baseline"] / 2


def test_forecast_uses_full_training_history(spark):
    def run_forecast(*event_hours: float) -> list[tuple]:
        rows = [
            make_silver_row(n, ts_at(hours=hour)) for n, hour in enumerate(event_hours)
        ]
        return collect_tuples(forecast_volume(make_silver_df(spark, rows), ts_at()))

    event_hours = (-499.5, -400, 0, 0.99, 167.99, 168)
    *_, actual, baseline, predictions = zip(*run_forecast(*event_hours))
    assert (actual, set(baseline)) == ((2, *[0] * 166, 1), {2 / 500})
    assert min(predictions) > 0
    assert [row[-1] for row in run_forecast(-20_000, *event_hours)] != pytest.approx(
        predictions
    )


def test_forecast_has_no_holdout_leakage(spark, odd_data, odd_past):
    columns = ("kafka_partition", "hour_start", "baseline", "forecast")
    with_holdout, without_holdout = (
        collect_tuples(learning.hourly_volume_forecast(spark, data_dir), *columns)
        for data_dir in (odd_data, odd_past)
    )
    assert with_holdout == without_holdout
    assert all(0 <= forecast < float("inf") for *_, forecast in with_holdout)


def test_recommendations_beat_popularity_baseline(spark, medium_data):
    silver_df = Dataset(spark, medium_data).silver()
    is_train = F.col("event_ts") < HOLDOUT_START
    train, holdout = (
        merchants_by_customer(silver_df.where(condition))
        for condition in (is_train, ~is_train)
    )
    customer_counts = Counter(
        merchant for merchants in train.values() for merchant in merchants
    )
    most_popular = sorted(
        customer_counts, key=lambda merchant: (-customer_counts[merchant], merchant)
    )
    baseline_hits = sum(
        len(
            holdout[customer_id].intersection(
                [name for name in most_popular if name not in visited][:5]
            )
        )
        for customer_id, visited in train.items()
    )
    assert (
        learning.merchant_recommendations(spark, medium_data).where("hit").count()
        > baseline_hits
    )


def test_recommendations_are_new_complete_and_have_no_holdout_leakage(
    spark, odd_data, odd_past
):
    with_holdout, without_holdout = (
        collect_tuples(learning.merchant_recommendations(spark, data_dir).drop("hit"))
        for data_dir in (odd_data, odd_past)
    )
    assert with_holdout == without_holdout
    train = merchants_by_customer(Dataset(spark, odd_past).silver())
    for customer_id, visited in train.items():
        unvisited = set().union(*train.values()) - visited
        recommendations = {
            rank: merchant
            for row_customer_id, rank, merchant in with_holdout
            if row_customer_id == customer_id
        }
        assert list(recommendations) == list(range(1, min(5, len(unvisited)) + 1))
        assert len(unvisited.intersection(recommendations.values())) == len(
            recommendations
        )


def test_long_tail_merchants_influence_recommendations(spark):
    def get_recommended_groups(rare_merchant: str) -> set[str]:
        visits = [
            (n, f"{'ab'[n % 2]}-{merchant_id}")
            for n in range(8)
            for merchant_id in range(300)
        ]
        visits += [(0, "a-small"), (1, "b-small"), (99, rare_merchant)]
        rows = [
            make_silver_row(0, customer_id=customer_id, merchant=name)
            for customer_id, name in visits
        ]
        recommendations_df = recommend_merchants(make_silver_df(spark, rows), tastes=2)
        return {
            name[0]
            for name in collect_column(
                recommendations_df.where("customer_id = 99"), "merchant"
            )
        }

    assert (get_recommended_groups("a-small"), get_recommended_groups("b-small")) == (
        {"a"},
        {"b"},
    )


def test_larger_outliers_score_higher(spark, tmp_path):
    train_df = make_silver_df(
        spark, [make_silver_row(n, amount=10.0) for n in range(50)]
    )
    amounts = [10.0, 1e2, 1e4, 1e9, 1e308, float("inf")]
    payments_df = make_silver_df(
        spark, [make_silver_row(n, amount=amount) for n, amount in enumerate(amounts)]
    )
    scored_df = AnomalyModel.train(train_df, f"{tmp_path}/model").score(payments_df)
    scores = [
        score for _, score in collect_tuples(scored_df, "transaction_id", "score")
    ]
    assert scores == sorted(set(scores))


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, tmp_path):
    rng = Random(0)

    def make_normal_row(txn_id: int) -> dict:
        customer_id = txn_id % 20
        amount = (10, 1000)[customer_id % 2] * rng.lognormvariate(0, 0.2)
        return make_silver_row(
            txn_id, ts_at(hours=txn_id % 6), customer_id=customer_id, amount=amount
        )

    AnomalyModel.train(
        make_silver_df(spark, map(make_normal_row, range(4000))), f"{tmp_path}/model"
    )
    anomalies = {
        -1: ({"amount": 9000.0}, "amount_for_customer"),
        -2: ({"currency": "XXX"}, "rare_currency"),
        -3: ({"merchant": None}, "rare_merchant"),
        -4: ({"event_ts": ts_at(hours=15)}, "rare_hour"),
        -5: ({"amount": float("nan")}, "amount_for_merchant"),
    }
    rows = [make_normal_row(txn_id) for txn_id in range(4000, 4200)]
    rows += [
        make_normal_row(0) | overrides | {"transaction_id": txn_id}
        for txn_id, (overrides, _) in anomalies.items()
    ]
    scored_df = AnomalyModel(spark, f"{tmp_path}/model").score(
        make_silver_df(spark, rows)
    )
    ranked_rows = collect_dicts(scored_df.orderBy(F.desc("score")))

    expected_reasons = {txn_id: reason for txn_id, (_, reason) in anomalies.items()}
    assert {
        row["transaction_id"]: row["reason"] for row in ranked_rows[:5]
    } == expected_reasons
    assert ranked_rows[0]["unusual"] and not any(
        row["unusual"] for row in ranked_rows[5:]
    )


def test_every_streamed_event_gets_one_score_and_few_are_flagged(spark, medium_data):
    scores_pdf = to_pandas(learning.payment_anomaly_scores(spark, medium_data))
    events_df = streams.stream_dedup_events(spark, medium_data)
    assert sorted(scores_pdf["event_id"]) == collect_column(events_df, "event_id")
    assert np.isfinite(scores_pdf["score"]).all()
    assert 0 < scores_pdf["unusual"].mean() < 0.05
