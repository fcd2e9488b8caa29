"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnlake.llm.batches import hash_strings, run_offsets, split_words

_UNSET = np.iinfo(np.uint64).max

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Only ASCII letters are lower-cased. A text with fewer than ``shingle_size`` words yields one
    shingle, and a text with no words yields none.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    shingles = word_hashes
    for shift in range(1, shingle_size):
        shingles = _mix_hash(shingles[:-1]) + word_hashes[shift:]

    def distinct_shingles(start: int, count: int) -> np.ndarray:
        if count < shingle_size:
            text_hash = (
                [xxhash.xxh3_64_intdigest(word_hashes[start : start + count])]
                if count
                else []
            )
            return np.array(text_hash, np.uint64)
        sorted_hashes = np.sort(shingles[start : start + count - shingle_size + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return list(
        map(distinct_shingles, run_offsets(word_counts).tolist(), word_counts.tolist())
    )


def compute_signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Return one signature of ``length`` minimum hash values per set.

    The fraction of slots in which two signatures match estimates their Jaccard similarity.

    Each element assigns ranks 0, 1, 2, ... to the slots using its own permutation, generated by an
    incremental Fisher-Yates shuffle, and adds a random fraction. Using each rank once per element
    lowers the variance. A set stops early once every slot has a value, as later ranks are larger.
    """
    signatures = np.full((len(sets), length), _UNSET)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    unfinished = np.ones(len(sets), bool)
    permutations = row_offsets = None
    for rank in range(length):
        hashes = _mix_hash(elements + np.uint64(_GOLDEN * (rank + 1) % 2**64))
        swap_idx = rank + ((hashes >> 32) * (length - rank) >> 32).astype(np.int64)
        slots = (
            swap_idx if permutations is None else permutations[row_offsets + swap_idx]
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * length + slots,
            hashes & 0xFFFFFFFF | rank << 32,
        )

        unfinished[unfinished] = signatures[unfinished].max(axis=1) == _UNSET
        active = np.flatnonzero(unfinished[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        swap_idx = swap_idx[active]
        if permutations is None:
            # Large sets finish at the first rank, so only small sets need a permutation table.
            permutations = np.tile(
                np.arange(length, dtype=np.min_scalar_type(length)), len(active)
            )
            row_offsets = np.arange(len(active)) * length
        else:
            row_offsets = row_offsets[active]
        permutations[row_offsets + swap_idx] = permutations[row_offsets + rank]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band; signatures with an identical band share a key."""
    slot_hashes = _mix_hash(
        signatures + _mix_hash(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    )
    return (
        slot_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(_MIX_1)
    values = (values ^ values >> 27) * np.uint64(_MIX_2)
    return values ^ values >> 31
