"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_and_check_rows,
    make_documents_df,
    make_edge_case_rows,
)
from txnlake.llm import queries
from txnlake.llm.byte_bpe import Vocabulary, decode, encode
from txnlake.llm.tables import read_table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = dict(vocabulary.ranks)
    pattern = vocabulary.pattern
    return tiktoken.Encoding(
        "peer", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    rng = random.Random(0)
    vocabulary = queries.load_multilingual_vocabulary()
    fragments = [*" \t\n\r'sé1▁\0\x85\u0558", "the", "'ll", "<unk>", "<|endoftext|>"]
    fragments += ["日本語", "Привет"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    codepoint_ranges = [(0, 0xD800), (0xE000, 0x34000)]
    texts += [
        "".join(chr(rng.randrange(*bounds)) + "'s" for _ in range(3000))
        for bounds in codepoint_ranges
    ]
    rows = [
        *enumerate([*texts, "a" * 20_001, " " * 5000 + "x"]),
        *make_edge_case_rows(1000),
    ]
    input_df = make_documents_df(spark, rows).withColumn("token_ids", F.lit("old"))
    reference_encode = make_reference_encoding(vocabulary).encode_ordinary
    for row in collect_and_check_rows(
        decode(encode(input_df, vocabulary), vocabulary), rows
    ):
        assert row.token_ids == reference_encode(row.text or "")
        assert (row.n_tokens, row.lossless) == (len(row.token_ids), True)
        assert row.decoded == (row.text or "").encode()


def test_exported_document_digests_match_tiktoken(spark, small_data):
    reference_encode = make_reference_encoding(
        queries.load_multilingual_vocabulary()
    ).encode_ordinary
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    for row in queries.token_round_trip(spark, small_data).collect():
        text = texts.pop(row.doc_id)
        packed_ids = struct.pack(f"<{row.n_tokens}I", *reference_encode(text))
        assert row.ids_sha256 == hashlib.sha256(packed_ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert not texts


def test_sentencepiece_scores_are_negated_ranks():
    model = Vocabulary(BYTE_RANKS | {b"ab": 300}).sentencepiece_model()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [processor.get_score(rank) for rank in (0, 97, 300)] == [0, -97, -300]


def test_handles_rank_gaps_and_tokens_unreachable_by_merges(spark):
    vocabulary = Vocabulary(BYTE_RANKS | {b"bc": 260, b"ab": 270, b"xyz": 280})
    row = encode(make_documents_df(spark, [(1, "abc\nxyz\nxyzz")]), vocabulary).first()
    assert row.token_ids == [97, 260, 10, 280, 10, *b"xyzz"]
    assert encode(make_documents_df(spark, []), vocabulary).collect() == []

    token_id_lists = [[280, 97], [], None, [None], [-1], [261], [97, 999]]
    decoded_df = decode(
        spark.createDataFrame(zip(token_id_lists), "token_ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [b"xyza", b"", *[None] * 5]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
