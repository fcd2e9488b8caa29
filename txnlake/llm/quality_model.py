"""An attention-based multiple-instance quality classifier trained on document-level labels.

Each document is a bag of passages. Passages are encoded as word shape, suffix and repetition
features, and :class:`txnlake.llm.attention.GatedAttention` weights and scores them. The text is
the only input. Scoring takes a single pass and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.attention import Bags, GatedAttention
from txnlake.llm.batches import (
    Batches,
    column_ddl,
    hash_strings,
    pad_to_blocks,
    map_slices,
    run_offsets,
    pack,
    positions_within_runs,
    split_words,
    sum_rows,
    unpack,
)
from txnlake.llm.rows import text_or_empty
from txnlake.sources import files
from txnlake.sources.workspace import materialize

PASSAGE_WORDS = 32

# Each pattern defines one feature: the fraction of a passage's words that match it.
_WORD_SHAPES = (
    r"^.{1,3}$",
    r"^.{7,}$",
    r"^.{13,}$",
    r"^\p{Ll}+[,.]?$",
    r"^\p{Lu}\p{Ll}",
    r"\p{Lu}{2}",
    r"\pN",
    r"[^\pL\pN,.]",
    r"^\PL+$",
    r"[.!?]$",
    r"[,;:]$",
)
_N_SUFFIX_FEATURES = 16
_N_FEATURES = len(_WORD_SHAPES) + _N_SUFFIX_FEATURES + 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped because the model is fitted in a single process.

    The sample is the first ``max_documents`` labelled documents in hash order, up to a total of
    ``max_passages`` passages (124 bytes each). Documents are never truncated.
    """

    max_documents: int = 10_000
    max_passages: int = 250_000
    steps: int = 1500
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A gated attention network fitted on this module's passage features."""

    network: GatedAttention

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityModel":
        """Train on the rows of ``labels`` that match a document and whose ``label_col`` is 0 or 1.

        Multiple labels for one id are averaged. With no usable labels, every score is 0.5.
        """
        sample = _sample_training_data(documents, labels, label_col, training)
        network = GatedAttention.untrained(_N_FEATURES, training.seed)
        if not len(sample):
            return cls(network)
        features, counts = unpack(sample["features"].combine_chunks(), np.float32)
        bags = Bags(features.reshape(-1, _N_FEATURES), counts // _N_FEATURES)
        return cls(
            network.fitted(
                bags, sample["label"].to_numpy(), training.steps, training.seed
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``attention``, one weight per passage.

        A null or blank text is scored as one empty passage.
        """
        network = self.network

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bags = encode_passages(batch["text"])
                scores, attention = network.predict(bags)
                offsets = pa.array(run_offsets(bags.sizes), pa.int32())
                weights = pa.ListArray.from_arrays(
                    offsets, attention.astype(np.float32)
                )
                # Round for reproducibility: matmul summation order depends on the batch.
                columns = {
                    "row": batch["row"],
                    "score": scores.round(9),
                    "attention": weights,
                }
                yield pa.record_batch(columns)

        row = F.struct("*").dropFields("score", "attention")
        packed = documents.select(row.alias("row"), text_or_empty().alias("text"))
        schema = f"{column_ddl(packed, 'row')}, score double, attention array<float>"
        return map_slices(packed, score_batches, schema).select(
            "row.*", "score", "attention"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights as JSON to any file system that Spark can access."""
        weights = {name: value.tolist() for name, value in self.network.weights.items()}
        files.write_note(spark, path, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        weights = files.read_note(spark, path)
        if weights is None:
            raise FileNotFoundError(f"There is no complete model at {path}.")
        return cls(
            GatedAttention({name: np.array(value) for name, value in weights.items()})
        )


def encode_passages(texts: pa.Array) -> Bags:
    """Compute features for each passage of ``PASSAGE_WORDS`` words, without truncating any text."""
    words, counts = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)

    # Feature lookup table: one row per distinct word, plus a zero row to pad final passages.
    lookup = np.zeros(
        (len(vocab) + 1, len(_WORD_SHAPES) + _N_SUFFIX_FEATURES), np.float32
    )
    for column, shape in enumerate(_WORD_SHAPES):
        lookup[:-1, column] = pc.match_substring_regex(vocab, shape).to_numpy(
            zero_copy_only=False
        )
    suffixes = pc.utf8_slice_codeunits(vocab, -2).dictionary_encode()
    buckets = (hash_strings(suffixes.dictionary) % _N_SUFFIX_FEATURES)[
        suffixes.indices.to_numpy()
    ]
    lookup[np.arange(len(vocab)), len(_WORD_SHAPES) + buckets] = 1

    def count_per_passage(flags: np.ndarray) -> np.ndarray:
        return pad_to_blocks(flags, counts, PASSAGE_WORDS, False)[0].sum(axis=1)

    passages, sizes = pad_to_blocks(codes, counts, PASSAGE_WORDS, len(vocab))
    lengths = (passages < len(vocab)).sum(axis=1)
    ordered = np.sort(passages, axis=1)
    dup_words = (
        (ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] < len(vocab))
    ).sum(axis=1)
    adjacent_dups = count_per_passage(
        (codes == np.roll(codes, 1)) & (positions_within_runs(counts) > 0)
    )
    dup_trigrams = count_per_passage(_ends_repeated_trigram(codes, counts))
    totals = np.column_stack(
        [sum_rows(lookup, passages), dup_words, adjacent_dups, dup_trigrams]
    )
    features = np.column_stack(
        [totals / np.maximum(lengths, 1)[:, None], lengths / PASSAGE_WORDS]
    )
    return Bags(features.astype(np.float32), sizes)


def _ends_repeated_trigram(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the words that end a trigram occurring more than once in their text."""
    ends = np.flatnonzero(positions_within_runs(counts) >= 2)
    trigram_hashes = np.repeat(np.arange(len(counts)), counts)[ends]
    for lag in range(3):
        # Polynomial hash. Any large odd multiplier works, and the overflow is intentional.
        trigram_hashes = trigram_hashes * 0x2545F4914F6CDD1D + codes[ends - lag]
    order = np.argsort(trigram_hashes)
    duplicates = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[ends[order[duplicates]]] = is_repeated[ends[order[duplicates + 1]]] = (
        True
    )
    return is_repeated


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, label_col: str, training: TrainingConfig
) -> pa.Table:
    """Collect ``label`` and packed ``features`` for a sample capped by :class:`TrainingConfig`."""

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            instances, sizes = encode_passages(batch["text"])
            features = pack(instances.reshape(-1), sizes * _N_FEATURES)
            yield batch.select(["draw", "label"]).append_column("features", features)

    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .withColumn("draw", F.xxhash64(F.lit(training.seed), "doc_id"))
        .orderBy("draw")
        .limit(training.max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    labelled = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("draw", "label", "text")
        .distinct()
    )
    encoded = materialize(
        map_slices(labelled, encode_batches, "draw long, label double, features binary")
        .withColumn("tie", F.xxhash64("features"))
        .withColumn("passages", F.length("features") / (4 * _N_FEATURES))
    )

    sort_keys = ["draw", "tie"]
    within_limits = (
        encoded.select(*sort_keys, "passages")
        .filter(F.col("passages") <= training.max_passages)
        .orderBy(*sort_keys)
        .limit(training.max_documents)
        .withColumn("so_far", F.sum("passages").over(Window.orderBy(*sort_keys)))
        .filter(F.col("so_far") <= training.max_passages)
    )
    sample = encoded.join(F.broadcast(within_limits), sort_keys, "left_semi").toArrow()
    return sample.sort_by([(name, "ascending") for name in sort_keys])
