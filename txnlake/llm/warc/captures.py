"""Join WARC records on their referenced ids to build one nested row per capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.scaling.keys import first_per_key, join_salted
from txnlake.sources.workspace import materialize


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group WARC records into one row per capture.

    The columns are ``capture_id``, ``request``, ``response``, ``metadata`` and ``original``. The
    nested columns hold full rows of ``records``, so drop the payloads first if they are not needed.
    ``response`` is a response or a revisit, ``original`` is the response that a revisit refers to,
    and ``metadata`` is an array.

    A request or metadata record is joined to a response if either references the other; metadata
    may also be linked through the request. Ties are broken by the smallest record id. An unmatched
    record becomes its own capture, with a null ``response``. Records are deduplicated by id, and
    records of other types or without an id are dropped.
    """
    is_capture_type = F.col("record_type").isin(
        "request", "response", "revisit", "metadata"
    )
    valid_records = records.filter(is_capture_type & F.col("record_id").isNotNull())
    keyed = valid_records.select(
        F.col("record_id").alias("id"), F.struct("*").alias("record")
    )
    records = materialize(
        first_per_key(keyed, ["id"], ["record.archive", "record.offset"])
    )

    def record_if_type(*types: str) -> Column:
        return F.when(F.col("record.record_type").isin(*types), F.col("record"))

    responses = records.filter(record_if_type("response", "revisit").isNotNull())
    requests_and_metadata = (
        records.filter(record_if_type("request", "metadata").isNotNull())
        .join(_resolve_capture_ids(records), "id", "left")
        .groupBy(F.coalesce("capture_id", "id").alias("capture_id"))
        .agg(
            F.min(record_if_type("request")).alias("request"),
            F.sort_array(F.collect_list(record_if_type("metadata"))).alias("metadata"),
        )
    )
    revisits = responses.select(
        F.col("id").alias("capture_id"), "record.refers_to"
    ).dropna()
    response_lookup = responses.toDF("refers_to", "original")
    originals = join_salted(revisits, response_lookup, ["refers_to"], ["capture_id"])
    return (
        responses.toDF("capture_id", "response")
        .join(originals, "capture_id", "left")
        .join(requests_and_metadata, "capture_id", "full")
        .withColumn("metadata", F.coalesce("metadata", F.array()))
        .select("capture_id", "request", "response", "metadata", "original")
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Return the ``capture_id`` for each record ``id`` that is one or two hops from a response."""
    references = records.select("id", F.explode("record.concurrent_to").alias("other"))
    edges = references.unionByName(references.toDF("other", "id"))

    def propagate_ids(resolved: DataFrame) -> DataFrame:
        neighbours = join_salted(
            edges, resolved.toDF("other", "capture_id"), ["other"], ["id"]
        )
        return neighbours.groupBy("id").agg(F.min("capture_id").alias("capture_id"))

    responses = records.filter(F.col("record.record_type").isin("response", "revisit"))
    direct = materialize(propagate_ids(responses.select("id", "id")))
    indirect = propagate_ids(direct).toDF("id", "further")
    return direct.join(indirect, "id", "full").select(
        "id", F.coalesce("capture_id", "further").alias("capture_id")
    )
