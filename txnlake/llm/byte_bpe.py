"""Byte-level BPE tokenisation using a sentencepiece model built from a rank file.

Each byte maps to a unique character, so each token maps to a piece. Piece scores are negated ranks
and the normaliser is the identity, so sentencepiece applies merges in rank order. No training or
shuffle is required.
"""

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from txnlake.llm.batches import (
    SMALL_SLICE_BYTES,
    Batches,
    column_ddl,
    map_slices,
    run_offsets,
    pack,
    unpack,
)
from txnlake.llm.rows import text_or_empty

# Splits text into pre-tokens, which are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PRE_TOKEN_CACHE_SIZE = 400_000
_MAX_CACHED_PRE_TOKEN_CHARS = 64

# These characters have no special meaning in sentencepiece.
_BYTE_AS_CHAR = {byte: 0x100 + byte for byte in range(256)}


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ``ranks`` (also used as ids) and the pre-tokenisation ``pattern``."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Only the driver reads it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def sentencepiece_model(self) -> bytes:
        """Build a serialised ``ModelProto`` whose piece ids equal the token ranks."""
        normal, unknown, unused, bpe = 1, 2, 5, 2
        pieces = [
            (
                (_token_to_piece(token), -rank, normal)
                if token
                else (f"<gap{rank}>", 0, unused)
            )
            for rank, token in enumerate(self.tokens())
        ]
        entries = [
            _encode_protobuf_field(
                1,
                _encode_protobuf_field(1, piece.encode())
                + _encode_protobuf_field(2, float(score))
                + _encode_protobuf_field(3, piece_type),
            )
            for piece, score, piece_type in [*pieces, ("<unk>", 0, unknown)]
        ]
        # TrainerSpec field 3 is model_type. NormalizerSpec fields 3 to 5 are disabled, as they
        # would add a leading space, collapse repeated spaces and escape whitespace.
        normaliser = (
            _encode_protobuf_field(1, b"identity")
            + _encode_protobuf_field(3, 0)
            + _encode_protobuf_field(4, 0)
            + _encode_protobuf_field(5, 0)
        )
        return (
            b"".join(entries)
            + _encode_protobuf_field(2, _encode_protobuf_field(3, bpe))
            + _encode_protobuf_field(3, normaliser)
        )

    def tokens(self) -> list[bytes | None]:
        """Return the tokens indexed by id, with None for unused ids."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return [by_rank.get(rank) for rank in range(max(by_rank) + 1)]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each text without truncation, adding ``token_ids``, ``n_tokens`` and ``lossless``.

    Null text produces no tokens, and special tokens are encoded as ordinary text. ``lossless`` is
    true if the ids decode back to the text, which holds unless the vocabulary's pattern skips
    characters.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> dict:
        ids, counts = codec.encode(texts)
        lists = pa.ListArray.from_arrays(
            pa.array(run_offsets(counts), pa.int32()), ids.view("<i4")
        )
        lossless = pc.equal(codec.decode(ids, counts), texts.cast(pa.binary()))
        return {"token_ids": lists, "n_tokens": counts, "lossless": lossless}

    output_types = {
        "token_ids": "array<int>",
        "n_tokens": "long",
        "lossless": "boolean",
    }
    return _with_columns(
        documents, vocabulary, text_or_empty(), encode_batch, output_types
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown id.
    """

    def decode_batch(codec: _Codec, packed: pa.Array) -> dict:
        return {"decoded": codec.decode(*unpack(packed, ">u4"))}

    def to_hex(token_id: Column) -> Column:
        hex_id = F.when(token_id.between(0, 2**31 - 1), F.lpad(F.hex(token_id), 8, "0"))
        return F.coalesce(hex_id, F.lit("F" * 8))

    ids = F.coalesce("token_ids", F.array(F.lit(-1)))
    packed = F.unhex(F.array_join(F.transform(ids, to_hex), ""))
    return _with_columns(
        encoded_df, vocabulary, packed, decode_batch, {"decoded": "binary"}
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text and decode the resulting ids in a single pass.

    Adds ``packed_ids`` (little-endian uint32, the format training data loaders memory-map),
    ``n_tokens`` and ``decoded``. Null text produces zero tokens and empty binary values.
    """

    def round_trip_batch(codec: _Codec, texts: pa.Array) -> dict:
        ids, counts = codec.encode(texts)
        decoded = codec.decode(ids, counts)
        return {"packed_ids": pack(ids, counts), "n_tokens": counts, "decoded": decoded}

    output_types = {"packed_ids": "binary", "n_tokens": "long", "decoded": "binary"}
    return _with_columns(
        documents, vocabulary, text_or_empty(), round_trip_batch, output_types
    )


def _with_columns(
    df: DataFrame,
    vocabulary: Vocabulary,
    source: Column,
    compute_columns: Callable[["_Codec", pa.Array], dict],
    outputs: Mapping[str, str],
) -> DataFrame:
    model = vocabulary.sentencepiece_model()

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = _Codec(vocabulary, model)
        for batch in batches:
            yield pa.record_batch(
                {"row": batch["row"], **compute_columns(codec, batch["source"])}
            )

    input_df = df.select(
        F.struct("*").dropFields(*outputs).alias("row"), source.alias("source")
    )
    schema = ", ".join([column_ddl(input_df, "row"), *map(" ".join, outputs.items())])
    result_df = map_slices(
        input_df, process_batches, schema, by="source", size=SMALL_SLICE_BYTES
    )
    return result_df.select("row.*", *outputs)


class _Codec:
    """Per-task encoder and decoder that caches the token ids of each pre-token."""

    def __init__(self, vocabulary: Vocabulary, model: bytes) -> None:
        self._ranks = vocabulary.ranks
        self._quick = regex.compile(vocabulary.pattern)
        self._careful = Split(Regex(vocabulary.pattern), "removed", invert=True)
        self._merger = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._tokens = pa.array([*vocabulary.tokens(), None], pa.binary())
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the token count of each text."""
        if len(self._known) > _PRE_TOKEN_CACHE_SIZE:
            self._known.clear()
        pre_tokens = [self._split(text) for text in texts.to_pylist()]
        uncached = list(set().union(*pre_tokens).difference(self._known))
        self._known.update(
            zip(uncached, self._merged([word.encode() for word in uncached]))
        )
        packed = [b"".join(map(self._known.__getitem__, words)) for words in pre_tokens]
        for word in uncached:
            if len(word) > _MAX_CACHED_PRE_TOKEN_CHARS:
                del self._known[word]
        return unpack(pa.array(packed, pa.binary()), _TOKEN_ID_DTYPE)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode each run of ``counts`` ids to bytes, or to null if it contains an unknown id."""
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        data, lengths = unpack(tokens, np.uint8)
        offsets = run_offsets(counts)
        n_unknown = np.diff(
            run_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[offsets]
        )
        return pc.if_else(
            n_unknown > 0, None, pack(data, np.diff(run_offsets(lengths)[offsets]))
        )

    def _split(self, text: str) -> list[str]:
        # The faster regex module treats some recent Unicode characters as letters, while other BPE
        # libraries do not yet. Python considers them all non-printable, so they skip the fast path.
        if text.replace("\n", "").replace("\r", "").replace("\t", "").isprintable():
            return self._quick.findall(text)
        return [word for word, _ in self._careful.pre_tokenize_str(text)]

    def _merged(self, words: list[bytes]) -> Iterator[bytes]:
        merged = (
            self._merger.encode(list(map(_token_to_piece, words)), num_threads=1)
            if words
            else []
        )
        for word, ids in zip(words, merged):
            # A pre-token in the vocabulary maps to one id, even if no merge sequence produces it.
            ids = [self._ranks[word]] if word in self._ranks else ids
            yield struct.pack(f"<{len(ids)}I", *ids)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_AS_CHAR)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
