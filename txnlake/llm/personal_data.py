"""Personal data (PII) detection using known formats and bootstrapped context patterns.

Addresses and numbers in well-known formats serve as seeds. The surrounding words become lexical
patterns such as ``reach me at _``. Patterns and entities form a bipartite graph that is scored
iteratively, following Agichtein and Gravano's Snowball (2000): patterns are scored by the entities
they match, and entities by their patterns. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.rows import broadcast_or_salted_join, text_or_empty
from txnlake.llm.spans import (
    SPAN_FIELDS,
    Detector,
    find_matches,
    overlaps_any,
    with_spans,
)
from txnlake.scaling.keys import prefilter_by_key_hash
from txnlake.sources.workspace import materialize


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long input.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, needs="+"),
)

# Matches candidate identifiers: groups of digits, or words containing a digit, "@" or "_".
_CANDIDATE_DETECTOR = Detector(
    "identifier",
    r"(?<![\w@])(?<![\w@][./-])(?:"
    r"\(?[0-9]++\)?(?:[ ./-][0-9]++(?![\w@]))++"
    r"|(?:[A-Za-z]++[./-]?)*+[0-9@_][\w@]*+(?:[./-][\w@]++)*+)",
    lambda value: F.length(value) >= 6,
)

_CONTEXT_CHARS = 48
_WORD_PATTERN = r"\p{L}+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and settings for confidence propagation.

    A pattern must match at least ``min_support`` distinct known entities. The sum of their
    confidences, divided by (the pattern's total entity count + 1), must reach ``min_confidence``.
    At least ``min_specificity`` of the phrase's occurrences in the corpus must be adjacent to a
    candidate identifier, which excludes generic patterns such as ``of the _``. Confidence is
    multiplied by ``decay`` at each hop from the seeds, for at most ``iterations`` hops.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2
    decay: float = 0.95
    iterations: int = 4


def find_personal_data(
    documents: DataFrame, rules: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``personal_data``, the spans detected in each text with a ``confidence`` (1 for seeds).

    Discovered entities have the kind ``identifier`` and are tagged wherever they occur, even
    without a matching pattern. Seeds of different kinds may overlap. Null and empty texts have no
    spans, and duplicate texts do not increase a pattern's support. Use
    :func:`txnlake.llm.spans.redact_spans` to mask the spans.
    """
    mentions = materialize(_find_mentions(documents))
    graph = materialize(_build_pattern_graph(documents, mentions, rules))
    seeds = mentions.filter("is_seed").withColumn("confidence", F.lit(1.0))
    discovered = broadcast_or_salted_join(
        mentions.filter(~F.col("is_seed")),
        _propagate_confidence(graph, rules),
        ["entity"],
        ["key", "start"],
    )
    return with_spans(
        documents, "personal_data", seeds.unionByName(discovered), "confidence"
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _find_mentions(documents: DataFrame) -> DataFrame:
    """Find seeds and any candidates not overlapping them, each with its ``entity`` and ``patterns``."""

    def build_pattern(side: str, *words: Column) -> Column:
        phrase_hash = F.xxhash64(*words)
        fields = F.struct(
            F.xxhash64(F.lit(side), phrase_hash).alias("pattern"),
            phrase_hash.alias("phrase"),
        )
        return F.when(F.concat(*words).isNotNull(), fields)

    left_words = F.reverse(_extract_words(F.col("before")))
    right_words = _extract_words(F.col("after"))
    patterns = F.array(
        build_pattern("left", F.get(left_words, 0)),
        build_pattern("left", F.get(left_words, 1), F.get(left_words, 0)),
        build_pattern("right", F.get(right_words, 0), F.get(right_words, 1)),
    )
    is_seed = F.col("rank") < len(SEED_DETECTORS)
    return (
        find_matches(documents, [*SEED_DETECTORS, _CANDIDATE_DETECTOR], _CONTEXT_CHARS)
        .withColumns({"is_seed": is_seed, "in_seed": overlaps_any(is_seed)})
        .filter("is_seed OR NOT in_seed")
        .withColumn("entity", F.xxhash64(F.lower("value")))
        .withColumn("patterns", F.array_compact(patterns))
        .select("key", "rank", *SPAN_FIELDS, "is_seed", "entity", "patterns")
    )


def _build_pattern_graph(
    documents: DataFrame, mentions: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Build pattern-entity edges for patterns that meet the support and specificity thresholds."""
    edges = materialize(
        mentions.select("entity", "is_seed", F.inline("patterns"))
        .groupBy("pattern", "phrase", "entity")
        .agg(F.max("is_seed").alias("is_seed"), F.count("*").alias("mentions"))
    )
    frequent_patterns = materialize(
        edges.groupBy("pattern", "phrase")
        .agg(F.count("*").alias("entities"), F.sum("mentions").alias("mentions"))
        .filter(F.col("entities") > rules.min_support)
    )
    occurrences = prefilter_by_key_hash(
        _hash_ngrams(documents), frequent_patterns, "phrase", frequent_patterns.count()
    )
    specific_patterns = materialize(
        frequent_patterns.join(occurrences.groupBy("phrase").count(), "phrase")
        .filter(F.col("mentions") >= rules.min_specificity * F.col("count"))
        .select("pattern", "entities")
    )
    return broadcast_or_salted_join(
        edges.select("pattern", "entity", "is_seed"),
        specific_patterns,
        ["pattern"],
        ["entity"],
    )


def _hash_ngrams(documents: DataFrame) -> DataFrame:
    """Hash every unigram and bigram in the corpus."""
    next_words = F.slice("word", 2, F.size("word")).alias("next")
    bigram_hash = F.when(F.col("next").isNotNull(), F.xxhash64("word", "next"))
    return (
        documents.select(_extract_words(text_or_empty()).alias("word"))
        .select(F.inline_outer(F.arrays_zip("word", next_words)))
        .select(F.stack(F.lit(2), F.xxhash64("word"), bigram_hash).alias("phrase"))
    )


def _propagate_confidence(graph: DataFrame, rules: BootstrapConfig) -> DataFrame:
    """Return the ``confidence`` of each seed or discovered ``entity`` in ``graph``.

    An entity's confidence is fixed when it is first discovered, which prevents a feedback loop
    between the entity and its patterns.
    """
    seeds = graph.filter("is_seed").select("entity").distinct()
    known_entities = materialize(seeds.withColumn("confidence", F.lit(1.0)))
    for _ in range(rules.iterations):
        precision = F.sum("confidence") / (F.max("entities") + 1)
        accepted_patterns = materialize(
            broadcast_or_salted_join(graph, known_entities, ["entity"], ["pattern"])
            .groupBy("pattern")
            .agg(F.count("*").alias("support"), precision.alias("precision"))
            .filter(F.col("support") >= rules.min_support)
            .filter(F.col("precision") >= rules.min_confidence)
        )
        error_probability = F.product(1 - F.col("precision"))
        new_entities = materialize(
            broadcast_or_salted_join(graph, accepted_patterns, ["pattern"], ["entity"])
            .groupBy("entity")
            .agg(F.round(rules.decay * (1 - error_probability), 6).alias("confidence"))
            .join(known_entities.toDF("entity", "known"), "entity", "left")
            .filter(F.isnull("known"))
            .drop("known")
        )
        if new_entities.isEmpty():
            break
        known_entities = known_entities.unionByName(new_entities)
    return known_entities
