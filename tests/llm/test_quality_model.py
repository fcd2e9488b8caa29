"""Tests for the attention network's gradients and the classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_and_check_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from txnlake.llm import queries
from txnlake.llm.attention import Bags, GatedAttention
from txnlake.llm.quality_model import PASSAGE_WORDS, QualityModel, TrainingConfig
from txnlake.llm.tables import read_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 3, 5]))
    labels = np.array([1, 0, 1])
    shapes = {
        name: value.shape for name, value in GatedAttention.untrained(5).weights.items()
    }
    weights = {name: rng.normal(size=shape) / 3 for name, shape in shapes.items()}

    def compute_loss(name: str, step: np.ndarray) -> float:
        scores, _ = GatedAttention(weights | {name: weights[name] + step}).predict(bags)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in GatedAttention(weights).gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_recall_meets_thresholds(spark, medium_data):
    scored_df = queries.quality_scores(spark, medium_data).filter("held_out")
    labeled_df = scored_df.join(read_table(spark, medium_data, "labels"), "doc_id")
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recalls = dict(labeled_df.groupBy("quality").agg(F.avg(is_correct)).collect())
    assert recalls[0] >= 0.85 and recalls[1] >= 0.95


def test_attention_locates_corrupted_passage_at_any_position(spark, tmp_path):
    def make_text(n: int, n_passages: int) -> str:
        passages = [
            generate_text(1000 * n + index, PASSAGE_WORDS)
            for index in range(n_passages)
        ]
        if n % 2 == 0:
            # Deliberately corrupt one passage.
            passages[n // 2 % n_passages] = passages[0].upper().replace(" ", "!! ")
        return " ".join(passages)

    train_df = make_documents_df(
        spark,
        [(n, make_text(n, 3 + n // 2 % 9)) for n in range(200)]
        + make_edge_case_rows(900),
    )
    edge_case_labels = [(0, 0), (900, 1), (901, None), (None, 1), (5000, 0)]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(200)] + edge_case_labels, LABELS_SCHEMA
    )
    path = str(tmp_path / "model.json")
    QualityModel.fit(train_df, labels_df, training=TrainingConfig(steps=400)).save(
        spark, path
    )

    rows = [(n, make_text(n, 20)) for n in range(400, 440)] + make_edge_case_rows(900)
    test_df = make_documents_df(spark, rows).withColumn("score", F.lit("old"))
    for row in collect_and_check_rows(
        QualityModel.load(spark, path).score(test_df), rows
    ):
        assert 0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-4)
        if row.doc_id in range(400, 440):
            assert round(row.score) == row.doc_id % 2
        if row.doc_id in range(400, 440, 2):
            assert np.argmax(row.attention) == row.doc_id // 2 % 20


def test_scores_default_to_one_half_without_usable_labels(spark):
    input_df = make_documents_df(spark, [(1, generate_text(1, 100))])
    labels_df = spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    model = QualityModel.fit(
        input_df, labels_df, training=TrainingConfig(max_passages=3)
    )
    assert model.score(input_df).first().score == 0.5
    assert (
        QualityModel.fit(input_df.limit(0), labels_df)
        .score(input_df.limit(0))
        .collect()
        == []
    )
