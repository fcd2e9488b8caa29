"""Rule-based quality filtering: text metrics and per-host boilerplate removal.

Menus, footers and notices recur across a host's documents. Lines are normalised, hashed and
counted per host, and documents that are mostly boilerplate are rejected. Only hashes are shuffled
to count and match the lines; the line numbers to remove are then joined back to each document.
Uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.rows import (
    join_results,
    document_key,
    let,
    broadcast_or_salted_join,
    text_or_empty,
)
from txnlake.sources.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_TRIGRAM_FIELDS = ("first", "second", "third")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate detection.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated trigrams. A line is boilerplate if it appears in
    more than ``max_line_documents`` distinct texts of a host, regardless of host size. A document
    is flagged ``depleted`` if over ``max_removed_percent`` of its words are removed as boilerplate.

    Lines of up to ``short_line_words`` words can recur by chance, so they must also appear in more
    than ``max_line_share`` of the host's texts, or in more than ``max_short_line_documents``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 3
    max_line_share: float = 0.01
    max_removed_percent: int = 50
    short_line_words: int = 2
    max_short_line_documents: int = 1000


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add text metrics, ``clean_text`` with boilerplate removed, and quality flags.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, computed on the original text. ``removed_lines`` lists 0-based line numbers
    and ``removed_words`` counts their words. ``kept`` is true unless ``base_failed`` or
    ``depleted``.

    Line matching ignores case, whitespace and numeric values; blank lines are preserved. Exact
    duplicates count as one document, so duplication alone does not get a text rejected. Rows with a
    null ``host_col`` are treated as one host. A null text has no words and a null ``clean_text``.
    """
    host_hash = F.xxhash64(F.col(host_col))
    key = document_key().withField("host", host_hash)
    texts = documents.select(
        key.alias("key"), host_hash.alias("host"), text_or_empty().alias("text")
    )
    boilerplate = materialize(_find_boilerplate(texts, rules))
    matches = broadcast_or_salted_join(
        _explode_lines(texts),
        boilerplate,
        ["host", "line"],
        ["key", "number"],
        sizes=boilerplate,
    )
    matches = materialize(matches.select("key", "number", "words"))
    # Compute metrics before the join so the text is not shuffled if only the flags are selected.
    joined = join_results(
        _with_text_metrics(documents),
        key,
        _aggregate_removals(matches),
        matches.count(),
    )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    cleanup_columns = {
        "removed_lines": F.coalesce("removed_lines", F.array()),
        "removed_words": F.coalesce("removed_words", F.lit(0)),
        "clean_text": _remove_lines(F.col("removed_lines")),
    }
    flag_columns = {
        "base_failed": (n_words < rules.min_words) | is_repetitive,
        "depleted": 100 * F.col("removed_words") > rules.max_removed_percent * n_words,
    }
    return (
        joined.withColumns(cleanup_columns)
        .withColumns(flag_columns)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's ``number``, hash (``line``) and word count (``words``)."""
    other_columns = [name for name in texts.columns if name != "text"]
    normalised = F.regexp_replace(F.lower(F.array_join("words", " ")), "[0-9]+", "0")
    return (
        texts.select(
            *other_columns, F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(F.col("line").rlike(_WORD_PATTERN))
        .withColumn("words", _extract_words(F.col("line")))
        .withColumns({"line": F.xxhash64(normalised), "words": F.size("words")})
    )


def _find_boilerplate(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate ``line`` hashes for each ``host``, with their occurrence ``count``."""
    n_distinct_texts = F.count_distinct("text_hash")
    texts = texts.select("host", "text", F.xxhash64("text").alias("text_hash"))
    host_counts = texts.groupBy("host").agg(n_distinct_texts.alias("all"))
    frequent_lines = materialize(
        _explode_lines(texts)
        .groupBy("host", "line", "words")
        .agg(n_distinct_texts.alias("texts"), F.count("*").alias("count"))
        .filter(F.col("texts") > rules.max_line_documents)
    )
    short_line_limit = F.least(
        rules.max_line_share * F.col("all"), F.lit(rules.max_short_line_documents)
    )
    return (
        broadcast_or_salted_join(
            frequent_lines, materialize(host_counts), ["host"], ["line"]
        )
        .filter(
            (F.col("words") > rules.short_line_words)
            | (F.col("texts") > short_line_limit)
        )
        .select("host", "line", "count")
    )


def _aggregate_removals(matches: DataFrame) -> DataFrame:
    """Aggregate ``removed_lines`` and ``removed_words`` by ``key``, ignoring duplicate rows."""
    lines = F.sort_array(F.collect_set(F.struct("number", "words")))
    n_words = F.aggregate("lines.words", F.lit(0).cast("long"), lambda acc, x: acc + x)
    return (
        matches.groupBy("key")
        .agg(lines.alias("lines"))
        .select(
            "key",
            F.col("lines.number").alias("removed_lines"),
            n_words.alias("removed_words"),
        )
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the given lines from ``text``, or return it unchanged if ``line_numbers`` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda number: lines[number]), "\n")

    cleaned = let(F.split(text_or_empty(), "\n"), join_remaining)
    return F.when(line_numbers.isNotNull(), cleaned).otherwise(F.col("text"))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _with_text_metrics(documents: DataFrame) -> DataFrame:
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    n_dup_lines = let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
    metrics = {
        "n_words": F.size,
        "word_chars": lambda words: F.length(F.array_join(words, "")),
        "n_symbols": lambda _: F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": lambda _: n_dup_lines,
        "n_repeat_words": _count_repeated_trigram_words,
    }

    def compute_metrics(words: Column) -> Column:
        return F.struct(
            *[fn(words).cast("long").alias(name) for name, fn in metrics.items()]
        )

    return documents.drop(*metrics).select(
        "*", F.inline(F.array(let(_extract_words(text), compute_metrics)))
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting the trigrams within each row makes duplicates adjacent, which avoids a shuffle.
    """
    n_trigrams = F.size(words) - len(_TRIGRAM_FIELDS) + 1
    width = len(_TRIGRAM_FIELDS)
    shifted = [
        F.slice(words, pos, n_trigrams).alias(name)
        for pos, name in enumerate(_TRIGRAM_FIELDS, 1)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("start"))
    )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            def equals(other: Column) -> Column:
                first, second, third = (
                    trigram[name] == other[name] for name in _TRIGRAM_FIELDS
                )
                return third & second & first

            return equals(F.get(ordered, index - 1)) | equals(F.get(ordered, index + 1))

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        n_trigrams > 1, let(let(trigrams, find_duplicate_starts), count_covered_words)
    ).otherwise(0)
