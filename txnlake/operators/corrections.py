"""Match invalid messages to the valid corrections that producers send afterwards."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import to_micros, micros_between
from txnlake.scaling.sequences import with_previous

CORRECTION_WAIT = timedelta(minutes=10)


def match_corrections(
    attempts: DataFrame, max_wait: timedelta = CORRECTION_WAIT
) -> DataFrame:
    """Match each invalid message to its transaction's next valid message within ``max_wait``.

    ``attempts`` holds validation results for messages with a transaction id. A range join would
    pair every invalid message with every valid one for a frequently retried transaction. Instead,
    each transaction is scanned in reverse arrival order, carrying the last valid message seen.
    """
    is_valid = F.isnull("failure_reason")
    reverse_sort_keys = {
        "_time": F.bitwise_not(F.unix_micros("kafka_ingest_ts")),
        "_invalid": ~is_valid,
        "_partition": F.bitwise_not("kafka_partition"),
        "_offset": F.bitwise_not("kafka_offset"),
    }
    with_next_valid = with_previous(
        attempts.withColumns(reverse_sort_keys),
        ["transaction_id"],
        list(reverse_sort_keys),
        carry=schemas.ARRIVAL_ORDER,
        among=is_valid,
    )
    wait_micros = micros_between("kafka_ingest_ts", "previous.kafka_ingest_ts")
    within_max_wait = wait_micros <= to_micros(max_wait)
    return with_next_valid.filter(~is_valid).select(
        *schemas.POSITION_COLUMNS,
        "transaction_id",
        "failure_reason",
        F.when(within_max_wait, F.col("previous.kafka_partition")).alias(
            "fix_partition"
        ),
        F.when(within_max_wait, F.col("previous.kafka_offset")).alias("fix_offset"),
        F.when(within_max_wait, wait_micros).alias("wait_microseconds"),
    )
