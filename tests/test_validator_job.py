"""Tests for the streaming validator and for dead-letter backfill and redrive."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    BASE_TIME,
    ts_at,
    collect_column,
    make_df,
    make_message_df,
    make_messages,
    payload,
    collect_tuples,
)
from tests.odd_tables import write_tables
from txnlake import schemas
from txnlake.jobs.publishing import DeadLetterRedriver, backfill_dead_letters
from txnlake.operators.ingest import decode_envelope
from txnlake.operators.letters import parse_dead_letters, encode_dead_letters
from txnlake.operators.validation import get_rejected_messages, validate
from txnlake.plans.messaging import dead_letter_redrive
from txnlake.sources.changelog import AppendLog
from txnlake.sources.topics import FolderTopic, StartPosition
from txnlake.streaming.runner import UNTIL_CAUGHT_UP
from txnlake.streaming.validator_job import DEFAULT_GROUP, Validator

PAYLOADS = [payload(1), None, payload(2, amount=0), payload(3, amount="2")]


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.archive(make_message_df(spark, make_messages(PAYLOADS)))
    return topic


def make_validator(spark, folder) -> Validator:
    return Validator(
        spark, FolderTopic(str(folder / "letters")).create(spark), str(folder)
    )


def get_dead_letter_offsets(validator: Validator) -> list[int]:
    return collect_column(
        parse_dead_letters(validator.dead_letters.read(validator.spark)),
        "source_offset",
    )


def test_new_consumer_group_starts_at_latest_then_resumes(spark, topic, tmp_path):
    validator = make_validator(spark, tmp_path)
    validator.start(topic, UNTIL_CAUGHT_UP).awaitTermination()
    assert collect_tuples(validator.totals()) == [(0, 0)]

    topic.archive(make_message_df(spark, make_messages(PAYLOADS, 10)))
    for _ in range(2):
        validator.start(topic, UNTIL_CAUGHT_UP).awaitTermination()
    assert get_dead_letter_offsets(validator) == [11, 12]
    assert collect_column(validator.accepted.read(), "kafka_offset") == [10, 13]


def test_failure_before_commit_does_not_duplicate_dead_letters(spark, topic, tmp_path):
    failing_validator = make_validator(spark, tmp_path)
    failing_validator.commits = AppendLog(
        spark, "unreachable://commits", failing_validator.commits.schema, []
    )
    with pytest.raises(StreamingQueryException):
        failing_validator.start(
            topic, UNTIL_CAUGHT_UP, StartPosition.EARLIEST
        ).awaitTermination()
    assert get_dead_letter_offsets(failing_validator) == [1, 2]

    validator = make_validator(spark, tmp_path)
    validator.start(topic, UNTIL_CAUGHT_UP).awaitTermination()
    assert get_dead_letter_offsets(validator) == [1, 2]
    assert collect_column(validator.accepted.read(), "kafka_offset") == [0, 3]
    assert collect_tuples(validator.totals()) == [(2, 2)]


def test_resumes_from_latest_commit_without_reprocessing(spark, topic, tmp_path):
    rewound_commits = [
        (DEFAULT_GROUP, 0, 4, BASE_TIME),
        (DEFAULT_GROUP, 0, 2, ts_at(1)),
        ("other", 0, 0, ts_at(2)),
    ]
    commits_df = make_df(spark, rewound_commits, schemas.OFFSET_COMMIT)
    first, second = (
        make_validator(spark, tmp_path / name) for name in ("first", "second")
    )

    first.start(topic, UNTIL_CAUGHT_UP, resume_from=commits_df).awaitTermination()
    assert (collect_tuples(first.progress()), get_dead_letter_offsets(first)) == (
        [(0, 1, 1, 4)],
        [2],
    )
    second.start(
        topic, UNTIL_CAUGHT_UP, resume_from=first.commits.read()
    ).awaitTermination()
    assert collect_tuples(second.totals()) == [(0, 0)]


def test_caught_up_partition_retains_committed_offset(spark, topic, tmp_path):
    topic.archive(make_message_df(spark, make_messages(PAYLOADS, kafka_partition=1)))
    offsets = [(DEFAULT_GROUP, 0, 4, BASE_TIME), (DEFAULT_GROUP, 1, 2, BASE_TIME)]
    commits_df = make_df(spark, offsets, schemas.OFFSET_COMMIT)
    first, second = (
        make_validator(spark, tmp_path / name) for name in ("first", "second")
    )

    first.start(topic, UNTIL_CAUGHT_UP, resume_from=commits_df).awaitTermination()
    assert collect_tuples(first.progress()) == [(0, 0, 0, 4), (1, 1, 1, 4)]
    second.start(
        topic, UNTIL_CAUGHT_UP, resume_from=first.commits.read()
    ).awaitTermination()
    assert (collect_tuples(second.totals()), get_dead_letter_offsets(second)) == (
        [(0, 0)],
        [],
    )


def test_dead_letter_backfill_is_idempotent(spark, topic, tmp_path):
    dead_letter_topic = FolderTopic(str(tmp_path / "letters"))
    messages_df = topic.read(spark)
    dead_letter_topic.publish(
        encode_dead_letters(
            get_rejected_messages(validate(messages_df.filter("kafka_offset = 1")))
        )
    )
    bronze_df = decode_envelope(messages_df.union(messages_df))
    assert [backfill_dead_letters(bronze_df, dead_letter_topic) for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_column(
        parse_dead_letters(dead_letter_topic.read(spark)), "source_offset"
    ) == [1, 2]


@pytest.mark.parametrize("times", [1, 2])
def test_redrive_plan_returns_retry_topic_contents(spark, tmp_path, monkeypatch, times):
    original_publish = FolderTopic.publish

    def publish_repeatedly(topic: FolderTopic, messages) -> None:
        for _ in range(times):
            original_publish(topic, messages)

    monkeypatch.setattr(FolderTopic, "publish", publish_repeatedly)
    common_fields = {"error": "e", "payload": {"a": 1}, "source_partition": 0}
    dead_letters = make_messages(
        json.dumps(common_fields | {"source_offset": offset}) for offset in (5, 6, 6)
    )
    result_df = dead_letter_redrive(
        spark, write_tables(tmp_path, dead_letters=dead_letters)
    )
    expected_per_publish = [
        (0, 5, "2", '{"a": 1}', "e", 1),
        (0, 6, "2", '{"a": 1}', "e", 2),
    ]
    assert collect_tuples(result_df) == sorted(expected_per_publish * times)


def test_redrive_deduplicates_events_across_runs(spark, topic, tmp_path):
    dead_letter_topic, retry_topic = (
        FolderTopic(str(tmp_path / name)) for name in ("letters", "retries")
    )
    redriver = DeadLetterRedriver(spark, retry_topic, str(tmp_path / "redrive"))
    for expected in (1, 0):
        dead_letter_topic.publish(
            encode_dead_letters(get_rejected_messages(validate(topic.read(spark))))
        )
        assert redriver.run(dead_letter_topic.read(spark)).count() == expected

    [(key, value)] = collect_tuples(retry_topic.read(spark), "kafka_key", "kafka_value")
    assert (key, json.loads(value)) == (b"2", json.loads(PAYLOADS[2]))
    assert redriver.set_aside.read().count() == 2
