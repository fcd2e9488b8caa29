"""Tests that sharding balances shard sizes and co-locates linked documents."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import collect_and_check_rows, make_documents_df, generate_text
from txnlake.llm import queries
from txnlake.llm.sharding import assign_shards, link_by_equal_value, write_shards


def assert_balanced_and_contiguous(rows: list, sizes: list[int], n_shards: int) -> None:
    for shard in range(n_shards):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        shard_size = sum(size for row, size in zip(rows, sizes) if row.shard == shard)
        assert slots == list(range(len(slots)))
        assert abs(shard_size - sum(sizes) / n_shards) <= max(sizes)


def test_document_shards_are_balanced_and_colocate_duplicates(spark, medium_data):
    rows = queries.document_shards(spark, medium_data).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 1000
    assert_balanced_and_contiguous(
        rows, [row["size"] for row in rows], queries.NUM_SHARDS
    )
    checksum_shard_pairs = {(row.text_crc32, row.shard) for row in rows}
    assert len(checksum_shard_pairs) == len(dict(checksum_shard_pairs))


def test_swaps_documents_between_full_shards_to_colocate_communities(spark):
    rng = random.Random(0)
    pairs = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(480) for _ in range(5)
    ]
    links = spark.createDataFrame(
        [*pairs, (1, None), (2, 9999)], "left long, right long"
    )
    rows = assign_shards(
        spark.range(480).toDF("doc_id"), links, 4, F.lit(1), steps=8
    ).collect()
    shards = {row.doc_id: row.shard for row in rows}
    assert_balanced_and_contiguous(rows, [1] * 480, 4)
    assert sum(shards[a] != shards[b] for a, b in pairs) < 0.2 * len(pairs)


def test_splits_group_larger_than_shard(spark, tmp_path):
    rows = [
        (n, "the same text" if n % 3 == 0 else generate_text(n, 2)) for n in range(2400)
    ]
    rows += [
        (5000, None),
        (5001, ""),
        (5002, "twice"),
        (5002, "twice"),
        (None, "no id"),
    ]
    input_df = make_documents_df(spark, rows).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(
        input_df, link_by_equal_value(input_df, F.md5("text")), 8, F.length("text"), 4
    )
    actual = collect_and_check_rows(sharded_df, rows)
    assert_balanced_and_contiguous(actual, [len(row.text or " ") for row in actual], 8)
    assert (
        max(
            Counter(row.shard for row in actual if row.text == "the same text").values()
        )
        > 200
    )

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "out"))
    part_files = sorted(tmp_path.glob("out/shard=3/part-*"))
    slots = [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ]
    assert slots == list(range(sum(row.shard == 3 for row in actual)))


def test_empty_input_returns_no_rows(spark):
    input_df = make_documents_df(spark, [])
    links = link_by_equal_value(input_df, F.md5("text"))
    assert assign_shards(input_df, links, 4, F.lit(1)).collect() == []
