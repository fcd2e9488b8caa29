"""Benchmark decontamination using latent semantic retrieval and exact verification.

Every document passage is embedded in a latent space (:mod:`txnlake.llm.latent`) and compared with
the benchmark passages by cosine similarity. Each candidate is verified by aligning the surrounding
text with the item (longest common subsequence, LCS) and checking for its answer. Items too short
for this use exact matching. Texts are tokenized once and never shuffled.
"""

import logging
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlake.llm.batches import (
    Batches,
    WordBatch,
    column_ddl,
    map_slices,
    run_offsets,
    pack,
    split_words,
    unpack,
)
from txnlake.llm.latent import (
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    term_id_dtype,
)
from txnlake.llm.rows import join_results, document_key, text_or_empty
from txnlake.scaling.sequences import running_sums
from txnlake.sources.layer import create_empty_df
from txnlake.sources.workspace import materialize

log = logging.getLogger(__name__)

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_SCORING_BATCH_SIZE = 2**18
_LEAK_FIELDS = "kind string, subsequence double, cosine double"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for retrieving and classifying leaks. Shares are fractions of an item's IDF weight.

    A passage is a candidate if its cosine similarity is at least ``min_cosine`` in a latent space
    of ``rank`` dimensions. A candidate is a ``copy`` if its LCS score reaches ``copy_share``; an
    ``excerpt`` if ``excerpt_words`` consecutive words match; and a ``paraphrase`` if it contains
    ``answer_share`` of the answer and the mean of its LCS score and unordered term overlap reaches
    ``paraphrase_share``.

    An item with fewer than ``min_item_words`` words is only reported as an exact ``copy``. Its
    expected number of chance matches must not exceed ``max_chance_copies``, with the corpus size
    capped at ``chance_words`` words for this estimate. More common items are skipped and counted
    in a warning.

    The benchmark is processed in blocks of ``block_chars`` characters to bound the broadcast size.
    """

    rank: int = 112
    min_cosine: float = 0.3
    copy_share: float = 0.6
    excerpt_words: int = 13
    paraphrase_share: float = 0.5
    answer_share: float = 0.6
    min_item_words: int = 5
    block_chars: int = 1_000_000
    max_chance_copies: float = 0.01
    chance_words: int = 1_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_col: str = "",
) -> DataFrame:
    """Add ``leaks``, one entry per ``benchmark`` item found in the text, and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``answer_col`` optionally names an
    answer column; by default, the last quarter of an item is used as its answer. Each entry holds
    the ``item_id``, the ``kind`` of leak, the ``subsequence`` score and the ``cosine`` similarity.
    Matching ignores case, punctuation and whitespace. Null and empty texts on either side never
    match, and duplicate items count once.
    """
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    output_schema = f"{column_ddl(texts, 'key')}, {column_ddl(benchmark, 'item_id')}, {_LEAK_FIELDS}"
    leaks = create_empty_df(documents.sparkSession, StructType.fromDDL(output_schema))
    for block in _iter_benchmark_blocks(benchmark, rules, answer_col):
        leaks = leaks.unionByName(
            materialize(_find_block_leaks(texts, block, rules, output_schema))
        )

    leak_entries = F.collect_set(F.struct("item_id", "kind", "subsequence", "cosine"))
    leaks_by_document = leaks.groupBy("key").agg(
        F.sort_array(leak_entries).alias("leaks")
    )
    annotated = join_results(
        documents, document_key(), leaks_by_document, leaks.count()
    )
    return annotated.withColumns(
        {
            "leaks": F.coalesce("leaks", F.array()),
            "contaminated": F.col("leaks").isNotNull(),
        }
    )


class _BenchmarkBlock:
    """A block of benchmark items encoded as term ids, using a vocabulary built from that block."""

    def __init__(self, block: pa.Table) -> None:
        texts, answers = (
            _tokenize_words(block[name].combine_chunks()) for name in ("text", "answer")
        )
        self.ids = block["item_id"].combine_chunks()
        self._vocabulary = pc.unique(pa.concat_arrays([texts.flat, answers.flat]))
        self.n_terms = len(self._vocabulary) + 1
        self.passages = Passages(self.term_ids(texts), texts.counts)
        self.terms = np.split(self.term_ids(texts), run_offsets(texts.counts)[1:-1])
        answer_terms = np.split(
            self.term_ids(answers), run_offsets(answers.counts)[1:-1]
        )
        fallbacks = [terms[len(terms) * 3 // 4 :] for terms in self.terms]
        self.answers = [
            answer if len(answer) else fallback
            for answer, fallback in zip(answer_terms, fallbacks)
        ]

    def term_ids(self, words: WordBatch) -> np.ndarray:
        """Return the 1-based term id of each word, or 0 for out-of-vocabulary words."""
        indices = pc.index_in(words.flat, self._vocabulary).fill_null(-1).to_numpy()
        return (indices + 1).astype(term_id_dtype(self.n_terms))


def _tokenize_words(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase alphanumeric tokens, with one token per Han or kana character."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    data, sizes = unpack(texts, np.uint8)
    normalized = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_AS_SPACE), np.uint8
    )
    return split_words(pack(normalized, sizes).view(pa.string()))


def _iter_benchmark_blocks(
    benchmark: DataFrame, rules: LeakRules, answer_col: str
) -> Iterator[_BenchmarkBlock]:
    """Yield the distinct benchmark items in blocks that exceed ``block_chars`` by at most one item."""
    item_chars = F.length("text") + F.length("answer")
    items = (
        benchmark.select(
            "item_id",
            text_or_empty().alias("text"),
            (text_or_empty(answer_col) if answer_col else F.lit("")).alias("answer"),
        )
        .filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
        .distinct()
        .withColumn("draw", F.xxhash64("item_id", "text", "answer"))
    )
    block_expr = F.floor((F.col("end") - item_chars) / rules.block_chars)
    items = materialize(
        running_sums(items, [], ["draw"], {"end": item_chars}).withColumn(
            "block", block_expr
        )
    )
    for (block_id,) in items.select("block").distinct().collect():
        yield _BenchmarkBlock(
            items.filter(F.col("block") == block_id).toArrow().sort_by("draw")
        )


def _find_block_leaks(
    texts: DataFrame, block: _BenchmarkBlock, rules: LeakRules, output_schema: str
) -> DataFrame:
    """Return one row for each (document, item) pair where an item in this block has leaked."""

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _tokenize_words(batch["text"])
            terms = pack(block.term_ids(words), words.counts)
            yield pa.record_batch({"key": batch["key"], "terms": terms})

    corpus = materialize(
        map_slices(texts, tokenize_batches, f"{column_ddl(texts, 'key')}, terms binary")
    )
    space = fit_latent_space(corpus, block.passages, block.n_terms, rules.rank)
    short_matcher = _ShortItemMatcher(block, space, rules)
    if short_matcher.too_common:
        log.warning(
            "%d short benchmark items cannot be told from chance and match nothing, such as %s.",
            len(short_matcher.too_common),
            block.ids.take(short_matcher.too_common[:10]).to_pylist(),
        )

    def match_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        passage_matcher = _PassageMatcher(block, space, rules)
        for batch in batches:
            terms, word_counts = unpack(batch["terms"], term_id_dtype(block.n_terms))
            leaks = passage_matcher.leaks(terms, word_counts) | short_matcher.leaks(
                terms, word_counts
            )
            if leaks:
                row_indices, item_indices = map(pa.array, zip(*leaks))
                columns = [batch["key"].take(row_indices), block.ids.take(item_indices)]
                columns += map(pa.array, zip(*leaks.values()))
                yield pa.record_batch(
                    columns, ["key", "item_id", "kind", "subsequence", "cosine"]
                )

    return map_slices(corpus, match_batches, output_schema, by="terms")


class _ShortItemMatcher:
    """Finds exact matches for items that are too short for latent semantic retrieval."""

    def __init__(
        self, block: _BenchmarkBlock, space: LatentSpace, rules: LeakRules
    ) -> None:
        self.too_common: list[int] = []
        self._numbers: dict[tuple, list[int]] = {}
        # Maps each item length to a mask of the terms that occur at each position.
        self._fitting: dict[int, np.ndarray] = {}
        n_words = min(space.strides * STRIDE, rules.chance_words)
        for item_idx, terms in enumerate(block.terms):
            if len(terms) >= rules.min_item_words:
                continue
            # IDF is computed per stride, and a term can occur at any position within a stride.
            match_probability = np.exp(
                -space.idf[terms].sum(dtype=float)
            ) / STRIDE ** len(terms)
            if n_words * match_probability > rules.max_chance_copies:
                self.too_common.append(item_idx)
                continue
            self._numbers.setdefault(tuple(terms.tolist()), []).append(item_idx)
            if len(terms) not in self._fitting:
                self._fitting[len(terms)] = np.zeros((len(terms), block.n_terms), bool)
            self._fitting[len(terms)][np.arange(len(terms)), terms] = True

    def leaks(
        self, terms: np.ndarray, word_counts: np.ndarray
    ) -> dict[tuple[int, int], tuple]:
        """Return (kind, subsequence, cosine) for each exact match, keyed by (row, item) index."""
        leaks, offsets = {}, run_offsets(word_counts)
        for item_length, term_masks in self._fitting.items():
            starts = np.arange(len(terms) - item_length + 1)
            for position, term_mask in enumerate(term_masks):
                starts = starts[term_mask[terms[starts + position]]]
            row_indices = np.searchsorted(offsets, starts, side="right") - 1
            within_text = starts + item_length <= offsets[row_indices + 1]
            ngrams = terms[starts[within_text, None] + np.arange(item_length)]
            for row_idx, ngram in zip(
                row_indices[within_text].tolist(), ngrams.tolist()
            ):
                for item_idx in self._numbers.get(tuple(ngram), ()):
                    leaks[row_idx, item_idx] = ("copy", 1.0, 1.0)
        return leaks


class _PassageMatcher:
    """Retrieves and verifies candidate passages within a single task."""

    def __init__(
        self, block: _BenchmarkBlock, space: LatentSpace, rules: LeakRules
    ) -> None:
        self._items = block
        self._space = space
        self._rules = rules
        passages = block.passages
        embeddings = space.embed(block.passages)
        norms = np.linalg.norm(embeddings, axis=1)
        item_lengths = np.array([len(terms) for terms in block.terms])[passages.owners]
        # An item's last stride is already covered by the preceding passage.
        is_complete = (passages.starts == 0) | (passages.starts + STRIDE < item_lengths)
        is_query = is_complete & (item_lengths >= rules.min_item_words) & (norms > 0)
        self._numbers = passages.owners[is_query]
        self._starts = passages.starts[is_query]
        self._lengths = norms[is_query]
        self._terms = passages.terms(np.flatnonzero(is_query))
        self._shares = space.idf[self._terms] / space.idf[self._terms].sum(
            axis=1, keepdims=True
        )
        # Scale queries so the dot product with a passage is the fraction of the query it contains.
        self._queries = np.ascontiguousarray(
            (embeddings[is_query] / self._lengths[:, None] ** 2).T
        )

    def leaks(
        self, terms: np.ndarray, word_counts: np.ndarray
    ) -> dict[tuple[int, int], tuple]:
        """Return (kind, subsequence, cosine) for the best match per (row, item) index pair."""
        leaks = {}
        seen = set()
        offsets = run_offsets(word_counts)
        for cosine, row_idx, item_idx, start in sorted(
            self._candidates(terms, word_counts), reverse=True
        ):
            if (row_idx, item_idx) in leaks or (row_idx, item_idx, start) in seen:
                continue
            seen.add((row_idx, item_idx, start))
            item_length = len(self._items.terms[item_idx])
            margin = STRIDE + item_length // 2
            doc_terms = terms[offsets[row_idx] : offsets[row_idx + 1]]
            window = doc_terms[max(0, start - margin) : start + item_length + margin]
            kind, lcs_score = self._verdict(item_idx, window)
            if kind:
                leaks[row_idx, item_idx] = (kind, round(lcs_score, 4), round(cosine, 2))
        return leaks

    def _candidates(
        self, terms: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (cosine, row index, item index, estimated word offset of the item) per candidate.

        Most hits are similar only in the latent space. A vectorized filter drops them unless the
        passage also contains at least ``min_cosine`` of the query's actual terms by IDF weight.
        """
        passages = Passages(terms, word_counts)
        for passage_indices, query_indices, cosines in self._hits(
            self._space.embed(passages)
        ):
            query_terms = np.ascontiguousarray(self._terms[query_indices].T)
            is_present = np.zeros(query_terms.shape, bool)
            for column in np.ascontiguousarray(passages.terms(passage_indices).T):
                is_present |= query_terms == column
            is_candidate = (is_present.T * self._shares[query_indices]).sum(
                axis=1
            ) >= self._rules.min_cosine
            starts = passages.starts[passage_indices] - self._starts[query_indices]
            fields = (
                cosines,
                passages.owners[passage_indices],
                self._numbers[query_indices],
                starts,
            )
            yield from zip(*(values[is_candidate].tolist() for values in fields))

    def _hits(self, embeddings: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage indices, query indices, cosines) that reach ``min_cosine``.

        A passage's norm is clamped to at least the query's norm. Otherwise, a single word shared
        with the benchmark could give the passage a near-perfect similarity to an item.
        """
        min_cosine = self._rules.min_cosine
        n_queries = max(1, len(self._lengths))
        norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings))
        batch_size = max(64, _SCORING_BATCH_SIZE // n_queries)
        for start in range(0, len(embeddings), batch_size):
            scores = (embeddings[start : start + batch_size] @ self._queries).reshape(
                -1
            )
            hits = np.flatnonzero(scores >= min_cosine)
            passage_indices, query_indices = start + hits // n_queries, hits % n_queries
            cosines = scores[hits] / np.maximum(
                norms[passage_indices] / self._lengths[query_indices], 1
            )
            yield tuple(
                values[cosines >= min_cosine]
                for values in (passage_indices, query_indices, cosines)
            )

    def _verdict(self, item_idx: int, window: np.ndarray) -> tuple[str | None, float]:
        rules = self._rules
        idf = self._space.idf
        item_terms = self._items.terms[item_idx]
        is_present = np.isin(item_terms, window, kind="table")
        overlap = idf[item_terms[is_present]].sum() / idf[item_terms].sum()
        may_be_excerpt = b"\1" * rules.excerpt_words in is_present.tobytes()
        if (
            overlap < min(rules.copy_share, rules.paraphrase_share)
            and not may_be_excerpt
        ):
            return None, 0.0
        lcs_score, longest_run = align(item_terms, window, idf)
        if lcs_score >= rules.copy_share:
            return "copy", lcs_score
        if longest_run >= rules.excerpt_words:
            return "excerpt", lcs_score
        is_similar = (lcs_score + overlap) / 2 >= rules.paraphrase_share
        if (
            is_similar
            and align(self._items.answers[item_idx], window, idf)[0]
            >= rules.answer_share
        ):
            return "paraphrase", lcs_score
        return None, lcs_score


def align(
    query_terms: np.ndarray, window: np.ndarray, weights: np.ndarray
) -> tuple[float, int]:
    """Return the weighted LCS as a fraction of the query's weight, and the longest common run length."""
    scores = np.zeros(len(window) + 1)
    run_lengths = np.zeros(len(window) + 1, int)
    longest_run = 0
    for term in query_terms:
        matches = window == term
        np.maximum(scores[1:], (scores[:-1] + weights[term]) * matches, out=scores[1:])
        np.maximum.accumulate(scores, out=scores)
        run_lengths[1:] = (run_lengths[:-1] + 1) * matches
        longest_run = max(longest_run, run_lengths.max())
    return float(scores[-1] / weights[query_terms].sum(dtype=float)), int(longest_run)
