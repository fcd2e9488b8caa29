"""Detect secrets in text, including those that can only be identified from context.

A credential has up to three parts: an access identifier, a secret and an endpoint. Strong matches
are reported on their own. Weak matches, such as a username, a host or a random-looking string, are
harmless alone and are reported only with a complementary part in the same scope. An interval join
links nearby parts, and window functions find the nearest complement at longer distances. Only
built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm.spans import (
    SPAN_FIELDS,
    Detector,
    find_matches,
    overlaps_any,
    with_spans,
)
from txnlake.sources.workspace import materialize

_ASSIGNMENT_OPERATOR_PATTERN = r"""["']? *+[:=] *+["']?"""
_ASSIGNMENT_PATTERN = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]++)"


def _build_setting_pattern(key_pattern: str) -> str:
    return rf"""(?<![A-Za-z])(?i:{key_pattern}){_ASSIGNMENT_OPERATOR_PATTERN}[^\s"',;]{{3,}}+"""


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 1)) >= 6


def _has_mixed_case_and_digit(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


STRONG_DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, _has_long_value),
    Detector("access", "AKIA[A-Z0-9]{16,}+", needs="AKIA"),
    Detector("hex", "[0-9a-f]{24,}+"),
)

WEAK_DETECTORS = (
    Detector(
        "account",
        _build_setting_pattern(
            "user(?:_?name)?|login|uid|(?:client|account|app|key)_?id"
        ),
    ),
    Detector(
        "passphrase",
        _build_setting_pattern(
            "pass(?:word|wd|phrase)?|pwd|pin|(?:secret|access)_?key"
        ),
    ),
    Detector("opaque", "[A-Za-z0-9+/_-]{20,}+={0,2}", _has_mixed_case_and_digit),
    Detector("url", r"""(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s"'<>]++""", needs="://"),
    Detector("host", _build_setting_pattern("host(?:name)?|server|endpoint")),
)

# A scope ends at an empty line, at a line of dashes, and before a [section] heading.
_SCOPE_END_DETECTOR = Detector(
    "scope_end", r"\n(?=[ \t\r]*+\n|-{3,}+\r?\n|\[[\w .-]++\]\r?\n)"
)

# Maps each secret kind to the identifier and endpoint kinds it can pair with. Random-looking
# strings are common near URLs, so those pairs are excluded to avoid false positives.
_IDENTIFIERS = ("access", "account")
_ENDPOINTS = ("url", "host")
_COMPLEMENTARY_KINDS = {
    "assign": _IDENTIFIERS + _ENDPOINTS,
    "passphrase": _IDENTIFIERS + _ENDPOINTS,
    "hex": _IDENTIFIERS + ("host",),
    "opaque": _IDENTIFIERS + ("host",),
}

# Only proximity links an opaque string to a credential. Other kinds can pair at any distance.
_DISTANT_PAIRS = [
    (kind, other)
    for kind, others in _COMPLEMENTARY_KINDS.items()
    if kind != "opaque"
    for other in others
]


def find_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Add a ``secrets`` column with all strong matches and any weak matches that have a complement.

    Two parts are linked if they share a scope, do not overlap, and are at most ``reach`` characters
    apart. A part with no such link falls back to its nearest complement anywhere in the scope,
    unless either is an ``opaque`` match (a random-looking string).

    A linked span's ``credential`` is the start offset of its secret, or of the earliest one if
    several are within ``reach``. It is null for an unlinked strong span. A weak match inside a
    strong one is not reported separately. Null or empty text produces no spans.
    """
    if reach < 1:
        raise ValueError("reach must be at least one character.")
    parts_df = materialize(_find_credential_parts(documents))
    nearby_links_df = (
        _link_nearby_parts(parts_df, reach)
        .select(
            "key",
            F.col("secret.start").alias("at"),
            F.inline(F.array("secret", "partner")),
        )
        .groupBy("key", "kind", "start")
        .agg(F.min("at").alias("credential"))
    )
    secrets_df = (
        _with_distant_link(parts_df)
        .join(nearby_links_df, ["key", "kind", "start"], "left")
        .withColumn("credential", F.coalesce("credential", "distant"))
        .filter(
            (F.col("rank") < len(STRONG_DETECTORS)) | F.col("credential").isNotNull()
        )
    )
    return with_spans(documents, "secrets", secrets_df, "credential")


def _find_credential_parts(documents: DataFrame) -> DataFrame:
    """Return the strong and weak matches, each with its ``scope`` index."""
    is_strong = F.col("rank") < len(STRONG_DETECTORS)
    is_scope_end = F.col("kind") == _SCOPE_END_DETECTOR.kind
    is_opaque = F.col("kind") == "opaque"
    is_redundant = (
        F.when(is_opaque, overlaps_any(~is_opaque & ~is_scope_end))
        .when(F.col("kind").isin("account", "passphrase"), overlaps_any(is_strong))
        .otherwise(False)
    )
    scope = F.count_if(is_scope_end).over(
        Window.partitionBy("key").orderBy("start", "rank")
    )
    return (
        find_matches(
            documents, [*STRONG_DETECTORS, *WEAK_DETECTORS, _SCOPE_END_DETECTOR]
        )
        .withColumns({"scope": scope, "redundant": is_redundant})
        .filter(~is_scope_end & ~F.col("redundant"))
        .select("key", "scope", "rank", *SPAN_FIELDS)
    )


def _link_nearby_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Pair each ``secret`` with every complementary ``partner`` within ``reach`` characters.

    This is a binned interval join: offsets are grouped into bins of ``reach`` characters, and the
    bin is part of the join key. Each bin holds a bounded number of parts, so the number of pairs
    grows linearly even for a credential dump.
    """

    def explode_to_bins(alias: str, kinds: tuple[str, ...], margin: int) -> DataFrame:
        first_bin = (F.col("start") - margin) / reach
        last_bin = (F.col("end") + margin) / reach
        return parts_df.filter(F.col("kind").isin(*kinds)).select(
            "key",
            "scope",
            F.explode(F.sequence(F.floor(first_bin), F.floor(last_bin))).alias("cell"),
            F.struct("kind", "start", "end").alias(alias),
        )

    valid_pairs = [
        f"{kind} {other}"
        for kind, others in _COMPLEMENTARY_KINDS.items()
        for other in others
    ]
    gap = F.greatest("secret.start", "partner.start") - F.least(
        "secret.end", "partner.end"
    )
    return (
        explode_to_bins("secret", tuple(_COMPLEMENTARY_KINDS), reach)
        .join(
            explode_to_bins("partner", _IDENTIFIERS + _ENDPOINTS, 0),
            ["key", "scope", "cell"],
        )
        .filter(F.concat_ws(" ", "secret.kind", "partner.kind").isin(valid_pairs))
        .filter(gap.between(0, reach))
    )


def _with_distant_link(parts_df: DataFrame) -> DataFrame:
    """Pair each part with its nearest complement and add the secret's start offset as ``distant``.

    Span boundaries in each scope are scanned once in each direction. A part's start looks up the
    last span of each kind to have ended, and its end looks up the next to start, so overlapping
    spans are never linked.
    """
    kind, start, end, is_start = (
        F.col(name) for name in ("kind", "start", "end", "opens")
    )
    position = F.when(is_start, start).otherwise(end)
    pairs = _DISTANT_PAIRS + [pair[::-1] for pair in _DISTANT_PAIRS]
    complements = {
        key: [right for left, right in pairs if left == key] for key, _ in pairs
    }

    def find_nearest(is_candidate: Column, *order_by: Column) -> Column:
        scope_window = Window.partitionBy("key", "scope").orderBy(*order_by)
        preceding = scope_window.rowsBetween(Window.unboundedPreceding, -1)
        boundary = F.struct(position.alias("position"), start)
        links = []
        for target_kind, complement_kinds in complements.items():
            nearest = F.last(
                F.when(is_candidate & (kind == target_kind), boundary), ignorenulls=True
            ).over(preceding)
            gap = F.abs(position - nearest["position"])
            link = F.struct(gap.alias("gap"), nearest["start"].alias("at"))
            links.append(
                F.when(kind.isin(complement_kinds) & nearest.isNotNull(), link)
            )
        return F.least(*links)

    prev_link = find_nearest(~is_start, position, is_start)
    next_link = find_nearest(is_start, position.desc(), is_start.desc())
    secret_start = F.when(kind.isin(*_COMPLEMENTARY_KINDS), start).otherwise(
        F.col("link.at")
    )
    return (
        parts_df.withColumn("opens", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("link", F.when(is_start, prev_link).otherwise(next_link))
        .groupBy(*parts_df.columns)
        .agg(F.min("link").alias("link"))
        .select(
            *parts_df.columns,
            F.when(F.col("link").isNotNull(), secret_start).alias("distant"),
        )
    )
