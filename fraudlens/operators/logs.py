"""Parse raw JSON container logs into a labelled, searchable table."""

import json
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.json_values import json_string, with_parsed_json
from fraudlens.functions.times import parse_instant, period_start, utc_date
from fraudlens.operators.series import label_filter

ERROR_STREAM = "stderr"
VOLUME_PERIOD = timedelta(minutes=5)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate log lines and extract each entry's timestamp, stream and message.

    Lines that are not in the expected JSON format are kept verbatim with ``parsed`` set to false.
    Missing or invalid timestamps fall back to ``shipped_at``.
    """
    is_parsed = F.col("log").isNotNull()
    log_fields = F.struct(
        *[
            json_string(F.col("json_fields")[key]).alias(key)
            for key in ("log", "stream", "time")
        ]
    )
    event_time = F.when(is_parsed, parse_instant(F.col("time"), max_fraction_digits=9))
    return (
        with_parsed_json(lines.distinct(), "raw_line")
        .select(*lines.columns, F.inline(F.array(log_fields)))
        .select(
            "entry_id",
            "job",
            "kube_namespace",
            "pod",
            F.coalesce(event_time, "shipped_at").alias("ts"),
            F.when(is_parsed, F.col("stream")).alias("log_stream"),
            F.coalesce("log", "raw_line").alias("message"),
            is_parsed.alias("parsed"),
        )
        .withColumn("log_date", utc_date(F.col("ts")))
    )


def _might_contain(text: str) -> Column:
    """Build a cheap prefilter, with no false negatives, for raw lines that contain ``text`` once unescaped."""
    has_short_escapes = (
        "/" in text or json.dumps(text, ensure_ascii=False) != f'"{text}"'
    )
    return F.col("raw_line").contains(text) | F.col("raw_line").contains(
        "\\" if has_short_escapes else "\\u"
    )


def search_logs(
    lines: DataFrame,
    text: str,
    equals: Mapping[str, str] | None = None,
    matches: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return entries whose labels pass ``label_filter`` and whose message contains ``text`` (case-sensitive).

    Lines that cannot match are filtered out at the scan, before they are shuffled or parsed.
    """
    candidates_df = lines.filter(label_filter(equals, matches) & _might_contain(text))
    return parse_log_lines(candidates_df).filter(F.col("message").contains(text))


def filter_stderr(lines: DataFrame) -> DataFrame:
    """Return the parsed entries that were written to stderr."""
    return parse_log_lines(lines.filter(_might_contain(ERROR_STREAM))).filter(
        F.col("log_stream") == ERROR_STREAM
    )


def log_volume(entries: DataFrame, period: timedelta = VOLUME_PERIOD) -> DataFrame:
    """Aggregate entry counts and message bytes per service and tumbling window."""
    return entries.groupBy(
        "kube_namespace", "job", period_start(F.col("ts"), period).alias("period_start")
    ).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("log_stream") == ERROR_STREAM).alias("stderr_entries"),
        F.count_if(~F.col("parsed")).alias("unparsed_entries"),
        F.zeroifnull(F.sum(F.octet_length("message"))).alias("message_bytes"),
    )
