"""Find regex match offsets and redact matches using only built-in DataFrame functions.

Spark returns matched text but not its position. Splitting the text on the same pattern gives the
gaps between matches, and a cumulative sum of gap and match lengths gives offsets in linear time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm.rows import join_results, document_key, let, text_or_empty
from txnlake.sources.workspace import materialize

# Offsets are 0-based and end-exclusive: start/end in code points, byte_* in UTF-8 bytes.
SPAN_FIELDS = ("kind", "start", "end", "byte_start", "byte_end")


@dataclass(frozen=True)
class Detector:
    """A rule for leftmost, non-overlapping matches of ``pattern``, filtered by ``accept`` if set.

    ``needs`` is a substring that every match must contain; texts without it skip the regex search.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    needs: str = ""


def find_matches(
    documents: DataFrame, detectors: Sequence[Detector], context_chars: int = 0
) -> DataFrame:
    """Return one row per accepted match, with the document ``key``, span and matched ``value``.

    ``rank`` is the detector's index in ``detectors``. ``before`` and ``after`` hold up to
    ``context_chars`` characters of context, stopping at the same detector's adjacent match.
    """
    text, value = F.col("text"), F.col("value")

    def per_detector(build_expr: Callable[[Detector], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("rank") == rank, build_expr(det))
                for rank, det in enumerate(detectors)
            ]
        )

    match_arrays = [
        F.when(
            text.contains(det.needs), F.regexp_extract_all(text, F.lit(det.pattern), 0)
        )
        for det in detectors
    ]
    gaps = per_detector(lambda det: F.split(text, det.pattern, -1))
    matches_with_gaps = F.arrays_zip(
        F.slice("gaps", 1, F.size("values")).alias("gap"),
        F.col("values").alias("value"),
        F.slice("gaps", 2, F.size("values")).alias("next_gap"),
        F.sequence(F.lit(1), F.size("values")).alias("ordinal"),
    )
    matches = (
        documents.select(document_key().alias("key"), text_or_empty().alias("text"))
        .select(
            "key", "text", F.posexplode(F.array(*match_arrays)).alias("rank", "values")
        )
        .filter(F.size("values") > 0)
        .select("key", "rank", "values", gaps.alias("gaps"))
        .select("key", "rank", F.inline_outer(matches_with_gaps))
        .select(
            "key",
            "rank",
            "ordinal",
            "value",
            F.length("gap").alias("gap_chars"),
            F.octet_length("gap").alias("gap_bytes"),
            F.right("gap", F.lit(context_chars)).alias("before"),
            F.left("next_gap", F.lit(context_chars)).alias("after"),
        )
        .distinct()
    )

    match_window = Window.partitionBy("key", "rank").orderBy("ordinal")
    end = F.sum(F.col("gap_chars") + F.length(value)).over(match_window)
    byte_end = F.sum(F.col("gap_bytes") + F.octet_length(value)).over(match_window)
    span_columns = {
        "kind": per_detector(lambda det: F.lit(det.kind)),
        "start": end - F.length(value),
        "end": end,
        "byte_start": byte_end - F.octet_length(value),
        "byte_end": byte_end,
    }
    return (
        matches.withColumns(span_columns)
        .filter(
            per_detector(lambda det: det.accept(value) if det.accept else F.lit(True))
        )
        .select("key", "rank", *SPAN_FIELDS, "value", "before", "after")
    )


def with_spans(
    documents: DataFrame, name: str, spans: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add array ``name`` of each document's ``spans`` and ``extra_cols``, sorted by start, rank."""
    spans = materialize(spans.select("key", "rank", *SPAN_FIELDS, *extra_cols))
    sortable = F.struct(
        "start", "rank", F.struct(*SPAN_FIELDS, *extra_cols).alias("span")
    )
    grouped = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(sortable))["span"].alias(name)
    )
    joined = join_results(documents, document_key(), grouped, spans.count())
    return joined.withColumn(name, F.coalesce(F.col(name), F.array()))


def overlaps_any(condition: Column) -> Column:
    """Return whether a span overlaps another in the same document that satisfies ``condition``."""

    def preceding_rows(*order_by: Column) -> Window:
        window = Window.partitionBy("key").orderBy(*order_by)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    start = F.col("start")
    end = F.col("end")
    rank = F.col("rank")
    max_prev_end = F.max(F.when(condition, end)).over(preceding_rows(start, rank))
    next_start = F.min(F.when(condition, start)).over(
        preceding_rows(start.desc(), rank.desc())
    )
    return F.coalesce((max_prev_end > start) | (next_start < end), F.lit(False))


def redact_spans(spans: Column, text_col: str = "text") -> Column:
    """Replace each of ``spans`` in ``text_col`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Text without spans is unchanged.
    """

    def build_redacted_text(source: Column) -> Column:
        def slice_bytes(start: Column, length: Column) -> Column:
            return F.substring(
                source["bytes"], start.cast("int") + 1, length.cast("int")
            )

        def build_segment(span: Column, index: Column) -> Column:
            # With starts and ends sorted separately, gaps lie between an end and the next start.
            prev_end = F.coalesce(F.get(source["ends"], index - 1), F.lit(0))
            gap = slice_bytes(prev_end, span["byte_start"] - prev_end).cast("string")
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["byte_start"] >= prev_end, F.concat(gap, mask))

        tail = slice_bytes(F.element_at(source["ends"], -1), F.length(source["bytes"]))
        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""), tail.cast("string")
        )

    source = F.struct(
        text_or_empty(text_col).cast("binary").alias("bytes"),
        F.sort_array(spans["byte_end"]).alias("ends"),
    )
    return F.when(F.size(spans) > 0, let(source, build_redacted_text)).otherwise(
        F.col(text_col)
    )
