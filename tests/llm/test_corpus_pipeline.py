"""End-to-end tests for the corpus pipeline. The email address and all texts are synthetic."""

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(77, 30)
OUTPUT_COLUMNS = (
    "kept",
    "clean_text",
    "component_id",
    "leaks",
    "contaminated",
    "personal_data",
)


def run_pipeline_on_rows(spark, data_dir: Path, rows: list[tuple]) -> list:
    input_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit(name) for name in OUTPUT_COLUMNS}
    )
    input_df = input_df.withColumn("n_chars", F.length("text").cast("long"))
    input_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(data_dir))
    assert result.columns == [*input_df.columns, "token_ids", "n_tokens", "lossless"]
    return result.collect()


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 200, 50)) for n in range(10, 20)]
    with_footer = [(n, generate_text(n, 80)) for n in range(20, 25)]
    dropped = [(30, "too short"), (31, "again " * 90), (32, clean[0][1])]
    dropped += [
        (33, replace_random_words(clean[1][1], 0, 1)),
        (34, f"{generate_text(34, 90)} {BENCHMARK_ITEM}"),
    ]
    edge_cases = make_edge_case_rows(100)
    rows = (
        clean
        + [(n, text + "\nAll rights reserved.") for n, text in with_footer]
        + dropped
        + edge_cases
    )

    actual = run_pipeline_on_rows(
        spark, tmp_path, [*rows, (40, f"{generate_text(40, 60)} kim@example.org ok")]
    )
    expected = (
        clean
        + with_footer
        + list(set(edge_cases[5:]))
        + [(40, f"{generate_text(40, 60)} [EMAIL] ok")]
    )
    assert sorted(repr((row.doc_id, row.text)) for row in actual) == sorted(
        map(repr, expected)
    )
    for row in actual:
        assert (
            row.n_chars == len(row.text)
            and row.lossless
            and row.n_tokens == len(row.token_ids)
        )
        assert all(row[name] == name for name in CONFLICTING_COLUMNS + OUTPUT_COLUMNS)


def test_empty_corpus_yields_empty_output(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == []
