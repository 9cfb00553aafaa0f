"""Strict validation of JSON and timestamp strings, for cases where Spark's parsers are too lenient."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accept standard JSON, plus the unquoted NaN and infinity values that many producers write.
READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "timeZone": "UTC",
}
# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Infinity literals that Spark accepts but that are not valid in any of our producers' JSON dialects.
NONSTANDARD_INFINITY_PATTERN = r"[+-]INF|\+Infinity"

_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_8601_PATTERN = (
    r"(?i)\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_RFC_3339_PATTERN = (
    r"(?i)\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)
_MIN_EPOCH_SECONDS = int(datetime(1, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_SECONDS = int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp())


def decode_utf8(payload_col: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(payload_col).cast("string"))


def is_json(text: Column) -> Column:
    """Check whether the string is exactly one JSON value. Never returns null.

    ``from_json`` ignores anything after the first value. Wrapping the input in an array makes trailing
    text a parse error, unless that text closes the array itself, which the second check rules out.
    """
    text = F.regexp_replace(text, NONSTANDARD_INFINITY_PATTERN, "?")

    def parses_as_array(suffix: str, expected_size: int) -> Column:
        wrapped = F.concat(F.lit("["), text, F.lit(suffix))
        return F.array_size(
            F.from_json(wrapped, "array<string>", READ_OPTIONS)
        ).eqNullSafe(expected_size)

    return parses_as_array("]", 1) & parses_as_array(",0]", 2)


def is_json_object(text: Column, parse_succeeded: Column) -> Column:
    """Check whether the string is exactly one JSON object. Never returns null.

    ``parse_succeeded`` indicates that ``from_json`` parsed an object without errors. This enables a
    fast path for typical flat payloads, so only the remaining rows need the expensive strict check.
    """
    # Slicing by bytes is several times faster than slicing by characters.
    without_last_byte = F.left(text.cast("binary"), F.octet_length(text) - 1).cast(
        "string"
    )
    ends_at_first_brace = text.endswith("}") & ~without_last_byte.contains("}")
    use_fast_path = (
        parse_succeeded
        & ends_at_first_brace
        & ~text.contains("INF")
        & ~text.contains("+Inf")
    )
    return F.when(use_fast_path, True).otherwise(text.rlike(r"\A\s*\{") & is_json(text))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 calendar date or date-time, assuming UTC if it has no zone. Return null if invalid."""
    year, month, day, hour, minute, second, fraction, zone = (
        F.regexp_extract(text, _ISO_8601_PATTERN, group) for group in range(1, 9)
    )
    time_parts = [F.lpad(part, 2, "0") for part in (hour, minute, second)]
    zone = F.when(F.length(zone) > 1, zone).otherwise("Z")
    formatted = F.format_string(
        "%s-%s-%sT%s:%s:%s.%s0%s", year, month, day, *time_parts, fraction, zone
    )
    normalized = F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_8601_PATTERN), formatted
    )
    return normalized.try_cast("timestamp")


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def is_rfc3339(text: Column) -> Column:
    """Check whether the string is an RFC 3339 date-time with a time zone and a valid calendar date."""
    return (
        text.rlike(_RFC_3339_PATTERN)
        & F.substring(text, 1, 10).try_cast("date").isNotNull()
    )
