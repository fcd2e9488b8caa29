"""Latent semantic analysis of TF-IDF passages using distributed randomized SVD.

The passage-term matrix A is never materialized. Each task computes ``A.T @ A @ X`` for its own
passages and a tall-and-skinny matrix X, and Spark sums the results (Halko, Martinsson and Tropp,
2011). Tasks only emit matrices of vocabulary size by rank.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.batches import (
    Batches,
    pad_to_blocks,
    map_slices,
    run_offsets,
    positions_within_runs,
    sum_rows,
    unpack,
)

# A passage is two strides long, so adjacent passages overlap by half.
STRIDE = 12

# Term id reserved for padding and out-of-vocabulary words.
NO_TERM = 0

_OVERSAMPLING = 16
_SUM_CHUNK_SIZE = 8192

# Each task emits a full matrix, so assign several files per task when there are enough files.
_TASKS_PER_CORE, _FILES_PER_TASK = 2, 16


def term_id_dtype(n_terms: int) -> np.dtype:
    """Return the smallest dtype for term ids in a vocabulary of size ``n_terms``."""
    return np.min_scalar_type(n_terms)


class Passages:
    """Overlapping passages from a batch of texts, stored as a sparse term-frequency matrix.

    Each term counts once per stride, so a repeated word cannot outweigh the others.
    """

    def __init__(self, terms: np.ndarray, word_counts: np.ndarray) -> None:
        self._strides, stride_counts = pad_to_blocks(
            terms, word_counts, STRIDE, NO_TERM
        )
        self._strides.sort(axis=1)
        self._strides[:, 1:] *= self._strides[:, 1:] != self._strides[:, :-1]
        self.owners = np.repeat(np.arange(len(word_counts)), stride_counts)
        self.starts = positions_within_runs(stride_counts) * STRIDE
        self.tails = run_offsets(stride_counts)[1:] - 1

    def terms(self, indices: np.ndarray) -> np.ndarray:
        """Return the term ids of the passages at ``indices``, one row per passage."""
        next_strides = self._strides.take(indices + 1, axis=0, mode="wrap")
        has_next = self.starts.take(indices + 1, mode="wrap") > 0
        return np.hstack([self._strides[indices], next_strides * has_next[:, None]])

    def frequencies(self, n_terms: int) -> np.ndarray:
        """Count the strides containing each term. Index ``NO_TERM`` holds the total stride count."""
        counts = np.bincount(self._strides.reshape(-1), minlength=n_terms)
        counts[NO_TERM] = len(self._strides)
        return counts

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A @ matrix``. The ``NO_TERM`` row of ``matrix`` must be zero."""
        stride_sums = sum_rows(matrix, self._strides)
        product = np.empty_like(stride_sums)
        np.add(stride_sums[:-1], stride_sums[1:], out=product[:-1])
        product[self.tails] = stride_sums[self.tails]
        return product

    def gram_times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ matrix``."""
        product = self.times(matrix)
        # The extra zero row is used to pad the per-term stride lists below.
        stride_sums = np.zeros((len(product) + 1, matrix.shape[1]), matrix.dtype)
        np.add(product[1:], product[:-1], out=stride_sums[1:-1])
        first_strides = np.flatnonzero(self.starts == 0)
        stride_sums[first_strides] = product[first_strides]

        terms = self._strides.reshape(-1)
        counts = np.bincount(terms, minlength=len(matrix))
        strides_by_term = np.argsort(terms, kind="stable")[counts[NO_TERM] :] // STRIDE
        counts[NO_TERM] = 0
        blocks, block_counts = pad_to_blocks(
            strides_by_term, counts, 2 * STRIDE, len(product)
        )
        return np.add.reduceat(
            sum_rows(stride_sums, blocks), run_offsets(block_counts)[:-1]
        )


@dataclass(frozen=True)
class LatentSpace:
    """Per-term ``idf``, and the top singular ``values`` and right ``vectors`` of the TF-IDF matrix.

    ``strides`` is the total number of strides used to compute the IDF.
    """

    idf: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    strides: int

    def embed(self, passages: Passages) -> np.ndarray:
        """Return the latent embedding of each passage.

        The top components mostly encode a passage's language and would make all passages in that
        language look similar. They are damped to the mean singular value, weighted by the values
        themselves because most are zero for a small corpus.
        """
        weighted_mean = np.average(self.values, weights=self.values)
        damping = weighted_mean / np.maximum(self.values, weighted_mean)
        return passages.times(
            self.idf[:, None] * self.vectors * damping.astype(np.float32)
        )


def fit_latent_space(
    corpus: DataFrame, queries: Passages, n_terms: int, rank: int, passes: int = 2
) -> LatentSpace:
    """Fit a latent space on ``queries`` and the passages in the packed ``terms`` of ``corpus``.

    Queries are upweighted to match the total weight of the corpus. Otherwise, the space would
    capture only the corpus's broad topics and could not distinguish between queries.
    """
    corpus_freqs = _sum_over_passages(
        corpus, n_terms, (n_terms,), lambda passages: passages.frequencies(n_terms)
    )
    query_freqs = queries.frequencies(n_terms)
    total_freqs = corpus_freqs + query_freqs
    idf = np.log((total_freqs[NO_TERM] + 1) / np.maximum(total_freqs, 1)).astype(
        np.float32
    )
    idf[NO_TERM] = 0
    query_weight = max(1.0, (corpus_freqs @ idf**2) / (query_freqs @ idf**2))

    sketch = np.random.default_rng(0).standard_normal(
        (n_terms, min(n_terms, rank + _OVERSAMPLING))
    )
    for _ in range(passes):
        basis = np.linalg.qr(sketch).Q.astype(np.float32)
        gram_product = partial(Passages.gram_times, matrix=idf[:, None] * basis)
        sketch = _sum_over_passages(
            corpus, n_terms, basis.shape, gram_product
        ) + query_weight * gram_product(queries)
        sketch *= idf[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.argsort(-eigenvalues)[:rank]
    singular_vectors = (basis @ eigenvectors[:, top_indices]).astype(
        np.float32, order="C"
    )
    singular_values = np.sqrt(np.maximum(eigenvalues[top_indices], 0))
    return LatentSpace(
        idf, singular_values, singular_vectors, int(total_freqs[NO_TERM])
    )


def _sum_over_passages(
    corpus: DataFrame,
    n_terms: int,
    shape: tuple[int, ...],
    map_fn: Callable[[Passages], np.ndarray],
) -> np.ndarray:
    """Sum ``map_fn`` over all passages, first within each task and then by chunk in a shuffle."""
    n_chunks = -(-int(np.prod(shape)) // _SUM_CHUNK_SIZE)

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += map_fn(Passages(*unpack(batch["terms"], term_id_dtype(n_terms))))
        chunks = np.array_split(total.reshape(-1), n_chunks)
        yield pa.record_batch({"part": np.arange(n_chunks), "values": pa.array(chunks)})

    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores * _TASKS_PER_CORE, len(corpus.inputFiles()) // _FILES_PER_TASK
    )
    terms = corpus.select("terms").coalesce(n_partitions)
    chunk_sums = (
        map_slices(terms, sum_partition, "part long, values array<double>", by="terms")
        .groupBy("part")
        .agg(Summarizer.sum(array_to_vector(F.col("values"))))
        .collect()
    )
    sorted_chunks = [
        vector.toArray() for _, vector in sorted(chunk_sums, key=lambda row: row.part)
    ]
    return (
        np.concatenate(sorted_chunks).reshape(shape) if chunk_sums else np.zeros(shape)
    )
