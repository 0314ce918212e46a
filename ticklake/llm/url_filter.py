"""Filter web page captures using the blocklist and allowlist rules that were in effect at fetch time.

Timestamped list entries are converted to validity intervals. Each capture is expanded to the few patterns that match
its URL, and an as-of join finds the active interval. The join unions candidates and intervals into one timeline per
pattern and scans it in slices, so a hot host with a long history causes neither a row explosion nor a skewed task.
Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    concat_ws,
    desc_nulls_first,
    explode,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    when,
)

from ticklake.llm.documents import join_lookup
from ticklake.operators.ordered import lead_struct, latest, scan
from ticklake.operators.ranking import top_n_per_group
from ticklake.sources.workspace import materialize

# Ordered by tie-breaking precedence, highest first.
ACTIONS = ("block", "allow", "remove")

# An optional scheme and user, the host (a name or an IPv6 address), an optional port, and the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#]*@)?)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[\p{L}\p{M}\p{N}._-]++)(?::\d*+)?+(/[^?#]*+)?+(?:[?#]|\s*+$)"
)
_IP_ADDRESS_PATTERN = r"^(?:\[.*|[\d.]+)$"


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Materialize ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to`` (exclusive; null if open).

    ``entries_df`` has ``pattern``, ``action``, ``category``, ``listed_at`` and ``expires_at``. A pattern is a host,
    which also matches its subdomains, and an optional path, which also matches its subpaths. An entry is valid until
    it expires or the pattern's next entry supersedes it; ``remove`` only closes the previous interval.

    Entries are deduplicated by pattern and timestamp, preferring the first action in ``ACTIONS``, then the latest
    expiry, then the first category in sort order. Entries with an unparseable pattern, an unknown action or a null
    ``listed_at`` are ignored.
    """
    parsed_df = _with_url_parts(
        entries_df.select("pattern", "action", "category", "listed_at", "expires_at"),
        "pattern",
    )
    normalized_df = parsed_df.filter(size("labels") > 0).select(
        _url_pattern(col("labels"), col("steps")).alias("pattern"),
        lower("action").alias("action"),
        col("category").cast("string"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        col("expires_at").cast("timestamp"),
    )
    normalized_df = normalized_df.filter(
        col("action").isin(*ACTIONS) & col("valid_from").isNotNull()
    )
    precedence = [
        array_position(lit(list(ACTIONS)), col("action")),
        desc_nulls_first("expires_at"),
        asc_nulls_last("category"),
    ]
    deduped_df = materialize(
        top_n_per_group(normalized_df, ["pattern", "valid_from"], precedence)
    )
    with_next_df = scan(
        deduped_df, ["pattern"], ["valid_from"], successor=lead_struct("valid_from")
    )
    valid_to = least("expires_at", "successor.valid_from")
    is_effective = (col("action") != "remove") & (
        valid_to.isNull() | (valid_to > col("valid_from"))
    )
    return materialize(
        with_next_df.filter(is_effective)
        .withColumn("valid_to", valid_to)
        .drop("expires_at", "successor")
    )


def apply_url_rules(captures_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Add ``verdict``, ``kept``, and the matched ``pattern`` with its ``category``, ``valid_from`` and ``valid_to``.

    ``captures_df`` has ``url`` and ``fetched_at``. The most specific active pattern applies: longest host first, then
    longest path. Matching ignores the scheme, user, port, query, fragment, repeated slashes and host case.
    The verdict is ``block``, ``allow`` or ``unlisted``; ``kept`` is true only for the last two. A null or unparseable
    URL gets ``invalid_url`` instead, and a null fetch time gets ``undated``. Duplicate rows get the same verdict.
    """
    capture_key = struct(
        col("url").cast("string").alias("url"),
        col("fetched_at").cast("timestamp").alias("at"),
    )
    rules_df = _join_active_rules(
        _match_candidate_patterns(
            captures_df.select(capture_key.alias("capture")), intervals_df
        ),
        intervals_df,
    )
    best_rule_df = (
        rules_df.groupBy("capture")
        .agg(max_by("rule", "specificity").alias("rule"))
        .select("capture", "rule.*")
    )
    joined_df = join_lookup(
        captures_df, capture_key, best_rule_df.withColumnRenamed("action", "verdict")
    )
    verdict = (
        when(size(_host_labels(capture_key["url"])) == 0, "invalid_url")
        .when(capture_key["at"].isNull(), "undated")
        .otherwise(coalesce("verdict", lit("unlisted")))
    )
    return joined_df.withColumn("verdict", verdict).withColumn(
        "kept", col("verdict").isin("allow", "unlisted")
    )


def _match_candidate_patterns(
    captures_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Return one row per distinct capture and matching ``pattern`` that was listed at any time."""
    patterns_df = _with_url_parts(intervals_df.select("pattern"), "pattern")
    # Longer patterns cannot match, so these limits bound the fan-out for URLs with thousands of labels or segments.
    max_labels, max_segments = patterns_df.agg(
        F.max(size("labels")), F.max(size("steps"))
    ).first()
    timestamped_df = captures_df.filter(col("capture.at").isNotNull()).distinct()
    label_counts = sequence(lit(1), least(size("labels"), lit(max_labels or 1)))
    segment_counts = sequence(lit(0), least(size("steps"), lit(max_segments or 0)))
    exploded_df = (
        _with_url_parts(timestamped_df, "capture.url")
        .filter(size("labels") > 0)
        .withColumn("label_count", explode(label_counts))
        .withColumn("step_count", explode(segment_counts))
    )
    host_suffix = F.slice("labels", -col("label_count"), col("label_count"))
    candidates_df = exploded_df.select(
        _url_pattern(host_suffix, F.slice("steps", 1, col("step_count"))).alias(
            "pattern"
        ),
        "capture",
        struct("label_count", "step_count").alias("specificity"),
    )
    return materialize(
        candidates_df.join(
            materialize(intervals_df.select("pattern").distinct()),
            "pattern",
            "left_semi",
        )
    )


def _join_active_rules(candidates_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """As-of join each candidate to the latest ``rule`` starting at or before its fetch time, if still valid."""
    rule_events_df = intervals_df.select(
        "pattern",
        col("valid_from").alias("at"),
        lit(False).alias("asks"),
        lit(0).alias("tie"),
        struct("action", "pattern", "category", "valid_from", "valid_to").alias("rule"),
    )
    lookup_events_df = candidates_df.withColumns(
        {"at": col("capture.at"), "asks": lit(True), "tie": F.hash("capture.url")}
    )
    timeline_df = rule_events_df.unionByName(lookup_events_df, allowMissingColumns=True)
    filled_df = scan(
        timeline_df, ["pattern"], ["at", "asks", "tie"], rule=latest(col("rule"))
    )
    is_active = col("rule").isNotNull() & (
        col("rule.valid_to").isNull() | (col("at") < col("rule.valid_to"))
    )
    return filled_df.filter(col("asks") & is_active)


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Add the URL's host labels as ``labels`` and its path segments as ``steps``."""
    path = rtrim(
        regexp_extract(col(url_col).cast("string"), _URL_PATTERN, 2), lit(" \t\r\n")
    )
    return df.withColumns(
        {
            "labels": _host_labels(col(url_col)),
            "steps": array_remove(split(path, "/"), ""),
        }
    )


def _host_labels(url: Column) -> Column:
    """Split the host into labels. An IP address yields one label and an unparseable URL yields none."""
    host = lower(regexp_extract(coalesce(url.cast("string"), lit("")), _URL_PATTERN, 1))
    labels = when(
        host.rlike(_IP_ADDRESS_PATTERN), array(btrim(host, lit(".")))
    ).otherwise(split(host, r"\."))
    return array_remove(labels, "")


def _url_pattern(host_labels: Column, path_segments: Column) -> Column:
    return concat_ws("/", array_join(host_labels, "."), path_segments)
