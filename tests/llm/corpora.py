"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo zü".split()
_STOPWORDS = "the of and to in a is that".split()

# Column names that the operators use internally, or that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "given",
    "node",
    "count",
    "position",
    "value",
    "size",
    "_salt",
    "a.b c",
)


def generate_text(seed: int, n_words: int, words_per_line: int = 0) -> str:
    """Generate random words mixed with stopwords, wrapped at ``words_per_line`` if given."""
    rng = random.Random(seed)

    def generate_word() -> str:
        is_stopword = rng.random() < 0.3
        return (
            rng.choice(_STOPWORDS)
            if is_stopword
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    words = [generate_word() for _ in range(n_words)]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in ``text`` with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = "".join(rng.choices(_SYLLABLES, k=5))
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    rows = [(*row, "host")[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array([row[2] for row in rows], pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_and_check_rows(result: DataFrame, input_rows: list[tuple]) -> list[Row]:
    """Collect an operator's ``result`` and assert that it only added columns to ``input_rows``."""
    output_rows = result.collect()
    assert len(result.columns) == len(set(result.columns))
    assert sorted(repr((row.doc_id, row.text)) for row in output_rows) == sorted(
        repr(tuple(row[:2])) for row in input_rows
    )
    assert all(row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS)
    return output_rows


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Build null, empty, blank and very long texts, a duplicate row, a reused id and a null id."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "\U0001f600 a b c\x1c\0",
        generate_text(1, 60_000, 500),
    ]
    duplicate_row = (first_id + 10, generate_text(2, 70))
    reused_id_row = (first_id + 10, generate_text(3, 70))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        reused_id_row,
        (None, generate_text(4, 70)),
    ]
