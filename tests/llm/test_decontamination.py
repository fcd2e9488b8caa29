"""Tests for detecting injected benchmark items, and for the latent space against a dense SVD."""

import random
from functools import cache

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
from txnlake.llm import queries
from txnlake.llm.decontamination import LeakRules, align, find_leaks
from txnlake.llm.latent import Passages, fit_latent_space
from txnlake.llm.tables import read_table

BENCHMARK_ITEMS = [generate_text(9000 + n, 15 + n % 50) for n in range(300)]


def make_contaminated_row(doc_id: int, passage: str) -> tuple:
    return (
        doc_id,
        f"{generate_text(doc_id, doc_id % 90)} {passage} {generate_text(doc_id + 5000, doc_id % 70)}",
    )


def test_flags_copies_edits_and_excerpts_but_not_clean_texts(spark):
    rows = [make_contaminated_row(n, item) for n, item in enumerate(BENCHMARK_ITEMS)]
    edited_items = [
        replace_random_words(item, n, len(item.split()) // 5)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    rows += [make_contaminated_row(n, item) for n, item in enumerate(edited_items, 300)]
    rows += [
        make_contaminated_row(600 + n, " ".join(BENCHMARK_ITEMS[n].split()[20:36]))
        for n in range(40, 300, 50)
    ]
    rows += [
        make_contaminated_row(907, BENCHMARK_ITEMS[7].upper().replace(" ", ",\n“"))
    ]
    rows += [(908, f"{generate_text(8, 50_000)} {BENCHMARK_ITEMS[8]}")]
    rows += [
        (n, generate_text(n, 400)) for n in range(1000, 1300)
    ] + make_edge_case_rows(2000)
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (7, BENCHMARK_ITEMS[7]),
        (300, None),
        (301, ""),
        (302, "of the"),
        (303, "?"),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")

    result = find_leaks(
        make_documents_df(spark, rows).withColumn("leaks", F.lit(0)), benchmark_df
    )
    leaks_by_doc = {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in collect_and_check_rows(result, rows)
    }
    for doc_id, leaks in leaks_by_doc.items():
        if doc_id is None or doc_id >= 1000:
            assert leaks == []
        elif not 300 <= doc_id < 600:
            assert leaks == [doc_id % 300]
    assert np.mean([leaks_by_doc[300 + n] == [n] for n in range(300)]) >= 0.98


def test_flags_paraphrased_question_only_with_its_answer(spark):
    words = [f"term{n}" for n in range(24)]
    answer = "forty two exactly"
    reordered = " ".join(words[16:23] + words[8:15] + words[:7])
    items = [(1, " ".join(words), answer), (None, "猫は箱の中で静かに眠る", None)]
    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, solution string"
    )
    rows = [
        make_contaminated_row(50, f"{reordered} so {answer}"),
        make_contaminated_row(51, reordered),
        make_contaminated_row(52, answer),
    ]
    rows += [make_contaminated_row(53, "そして猫は箱の中で静かに眠ると思う")]
    result = find_leaks(
        make_documents_df(spark, rows),
        benchmark_df,
        LeakRules(block_chars=10),
        "solution",
    )
    leak_kinds = {
        row.doc_id: [leak.kind for leak in row.leaks] for row in result.collect()
    }
    assert leak_kinds == {50: ["paraphrase"], 51: [], 52: [], 53: ["copy"]}


@pytest.mark.parametrize("others", [[], [(9, BENCHMARK_ITEMS[0])]])
def test_short_items_match_verbatim_unless_likely_by_chance(spark, caplog, others):
    # Synthetic benchmark items.
    items = [
        (1, "quartz lynx fjord waltz"),
        (2, "zephyr quokka"),
        (3, "Zephyr quokka?"),
    ]
    benchmark_df = spark.createDataFrame(
        [*items, (4, "of the"), *others], "item_id long, text string"
    )
    rows = [
        make_contaminated_row(50, "Quartz, lynx\nfjord waltz!"),
        (51, "zephyr quokka"),
        make_contaminated_row(52, "of the"),
    ]
    rows += [
        make_contaminated_row(53, "quartz lynx fjord and waltz"),
        make_contaminated_row(54, "quokka zephyr"),
    ]
    rows += [(n, f"quokka {generate_text(n, 400)} zephyr") for n in range(60, 64)]
    rows += [(n, generate_text(n, 400)) for n in range(100, 200)] + make_edge_case_rows(
        2000
    )
    input_df = make_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")

    leaks_by_doc = {
        row.doc_id: [(leak.item_id, leak.kind) for leak in row.leaks]
        for row in collect_and_check_rows(find_leaks(input_df, benchmark_df), rows)
        if row.contaminated
    }
    assert leaks_by_doc == {50: [(1, "copy")], 51: [(2, "copy"), (3, "copy")]}
    assert "1 short benchmark items" in caplog.text and "[4]" in caplog.text


def test_flagged_exported_documents_match_substring_search(spark, medium_data):
    def collect_normalized_texts(table_name: str) -> list:
        normalized_text = F.lower(F.regexp_replace("text", r"[^\p{L}]", ""))
        df = read_table(spark, medium_data, table_name)
        return df.select(df.columns[0], normalized_text).collect()

    items = [text for _, text in collect_normalized_texts("benchmark")]
    expected = {
        n
        for n, text in collect_normalized_texts("documents")
        if any(item in text for item in items)
    }
    flagged = (
        queries.benchmark_leaks(spark, medium_data).filter("contaminated").collect()
    )
    assert expected and {row.doc_id for row in flagged} == expected


def test_empty_benchmark_flags_nothing(spark):
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    row = find_leaks(
        make_documents_df(spark, [(1, BENCHMARK_ITEMS[0])]), benchmark_df
    ).first()
    assert (row.leaks, row.contaminated) == ([], False)


def test_distributed_svd_matches_dense_svd(spark):
    rng, n_terms = np.random.default_rng(0), 90
    texts = [
        rng.integers(30, size=rng.integers(80), dtype="u1") + n % 3 * 30
        for n in range(200)
    ]
    corpus_df = spark.createDataFrame(
        [(text.tobytes(),) for text in texts], "terms binary"
    )
    passages = Passages(np.concatenate(texts), np.array([len(text) for text in texts]))
    space = fit_latent_space(corpus_df, passages, n_terms, rank=3, passes=3)

    dense = passages.times(np.diag(space.idf))
    _, values, vectors = np.linalg.svd(np.vstack([dense, dense]), full_matrices=False)
    assert space.values == pytest.approx(values[:3], rel=0.01)
    assert np.abs(vectors[:3] @ space.vectors).diagonal() == pytest.approx(1, abs=0.01)


def test_alignment_matches_recursive_definition():
    rng = random.Random(0)
    weights = np.array([0, 1, 2, 5.0])

    @cache
    def weighted_lcs(a: tuple, b: tuple) -> float:
        if not a or not b:
            return 0
        match_score = weighted_lcs(a[1:], b[1:]) + weights[a[0]] * (a[0] == b[0])
        return max(match_score, weighted_lcs(a[1:], b), weighted_lcs(a, b[1:]))

    for _ in range(100):
        a = tuple(rng.choices([1, 2, 3], k=8))
        b = tuple(rng.choices(range(4), k=rng.randrange(14)))
        longest_run = max(
            j - i for i in range(9) for j in range(i, 9) if bytes(a[i:j]) in bytes(b)
        )
        expected = weighted_lcs(a, b) / weights[list(a)].sum(), longest_run
        assert align(np.array(a), np.array(b), weights) == pytest.approx(expected)
