"""Tests for text quality metrics and boilerplate removal."""

import random
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, run_sql
from tests.llm.corpora import (
    collect_and_check_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from txnlake.llm import queries
from txnlake.llm.quality_rules import QualityRules, apply_quality_rules

MEASURES_SQL = (files(queries) / "text_measures.sql").read_text()


def test_quality_verdicts_match_reference_sql(spark, medium_data):
    result = queries.quality_verdicts(spark, medium_data)
    expected = run_sql(medium_data, MEASURES_SQL)
    assert_tables_equal(result.select(*expected.column_names).toArrow(), expected)
    assert result.filter("kept AND base_failed").isEmpty()


def test_edge_case_text_metrics_match_reference_sql(spark):
    rng, fragments = random.Random(0), [
        *"ab#é<",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    half_repeated = "x " * 25 + " ".join(f"w{n}" for n in range(25))
    texts += [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        "x " + half_repeated,
    ]
    texts += ["a a a", "a " * 50_000]
    input_df = make_documents_df(
        spark, enumerate(texts + [text for _, text in make_edge_case_rows(0)])
    )
    with duckdb.connect() as conn:
        conn.register("documents", input_df.toArrow())
        expected = conn.sql(MEASURES_SQL).to_arrow_table()
    assert_tables_equal(
        apply_quality_rules(input_df).select(*expected.column_names).toArrow(), expected
    )


def test_removes_per_host_boilerplate_and_rejects_depleted_documents(
    spark, without_broadcasts
):
    menu = generate_text(100, 40)
    infrequent_line = generate_text(101, 10)
    rows = [
        (n, f"{generate_text(n, 60)}\n\nCopyright  {2000 + n} SHOP", "shop")
        for n in range(700)
    ]
    rows += [
        (700 + n, f"{menu}\n{generate_text(n + 700, 38)}\n{infrequent_line}", None)
        for n in range(3)
    ]
    rows += [(710, f"{menu}\n{generate_text(710, 40)}", None)]
    rows += [(711, f"{menu.upper()}\n{generate_text(711, 39)}", None)]
    rows += [(720, f"{menu}\ncopyright 1 shop\n{generate_text(720, 20)}", "elsewhere")]
    rows += [
        (730 + n, generate_text(730, 80, 10), "mirror") for n in range(9)
    ] + make_edge_case_rows(800)
    result = apply_quality_rules(
        make_documents_df(spark, rows).withColumn("N_WORDS", F.lit("old"))
    )
    by_id = {row.doc_id: row for row in collect_and_check_rows(result, rows)}

    assert all(
        by_id[n].clean_text == generate_text(n, 60) + "\n" and by_id[n].kept
        for n in range(700)
    )
    assert (by_id[5].removed_lines, by_id[5].removed_words) == ([2], 3)
    assert by_id[700].clean_text == f"{generate_text(700, 38)}\n{infrequent_line}"
    assert by_id[710].kept and by_id[711].depleted and not by_id[711].kept
    unchanged = [by_id[n] for n in (720, 730, 805, None)]
    assert all(row.kept and row.clean_text == row.text for row in unchanged)
    assert (by_id[800].clean_text, by_id[800].n_words, by_id[800].kept) == (
        None,
        0,
        False,
    )


@pytest.mark.parametrize("salted", [False, True])
def test_removes_footer_found_in_small_fraction_of_large_host(spark, request, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")
    footer = "All rights reserved."
    passage = generate_text(9000, 70)
    rows = [(n, f"{generate_text(n, 60)}\n{footer}") for n in range(20)]
    rows += [(n, f"{passage}\n{generate_text(n, 20)}") for n in range(20, 40)]
    rows += [(n, f"{generate_text(n, 60)}\nYes.") for n in range(40, 60)]
    rows += [(n, f"Main menu\n{generate_text(n, 60)}") for n in range(60, 4000)]
    rows += [rows[0], (*rows[0], "elsewhere")]
    result = collect_and_check_rows(
        apply_quality_rules(make_documents_df(spark, rows)), rows
    )
    by_id = {row.doc_id: row for row in result if row.source == "host"}

    assert all(
        by_id[n].clean_text == generate_text(n, 60)
        for n in [*range(20), *range(60, 4000)]
    )
    assert (by_id[0].removed_lines, by_id[0].removed_words, by_id[0].kept) == (
        [1],
        3,
        True,
    )
    assert all(by_id[n].depleted and not by_id[n].kept for n in range(20, 40))
    assert all(by_id[n].clean_text == by_id[n].text for n in range(40, 60))
    assert [row.removed_lines for row in result if row.source == "elsewhere"] == [[]]


def test_removes_short_lines_above_document_count_threshold(spark):
    endings = ["Privacy policy"] * 6 + ["Yes."] * 5 + [""] * 989
    rows = [
        (n, f"{generate_text(n, 60)}\n{ending}") for n, ending in enumerate(endings)
    ]
    result = apply_quality_rules(
        make_documents_df(spark, rows), QualityRules(max_short_line_documents=5)
    )
    assert sorted(
        row.doc_id for row in result.filter("removed_words > 0").collect()
    ) == [*range(6)]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
