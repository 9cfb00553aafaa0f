"""CLI option definitions and parsers. Each option has the same meaning in every command that accepts it."""

import inspect
from collections.abc import Sequence
from datetime import datetime, timedelta

from gaugehouse.entry_points import EntryPoint
from gaugehouse.functions.instants import as_utc
from gaugehouse.functions.rules import BASIC_RULES, STRICT_RULES, InRange, RuleSet
from gaugehouse.layers.metrics import STATISTICS
from gaugehouse.schemas import MEASURES
from gaugehouse.sources.feeds import FORMATS
from gaugehouse.sources.snapshot import TABLES


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a duration."""
    return timedelta(seconds=float(text))


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def value_range(text: str) -> InRange:
    """Parse ``measure=low:high`` into a range rule. Measures other than the four built-in ones are optional."""
    column, _, bounds = text.partition("=")
    low, high = map(float, bounds.split(":"))
    return InRange(column, low, high, optional=column not in MEASURES)


def metric_choice(text: str) -> tuple[str, list[str]]:
    """Parse ``measure=avg,max`` into a measure and its statistics. A bare ``measure`` selects all statistics."""
    measure, _, statistics_csv = text.partition("=")
    statistics = statistics_csv.split(",") if statistics_csv else list(STATISTICS)
    if not set(statistics) <= set(STATISTICS):
        raise ValueError(text)
    return measure, statistics


def table_address(text: str) -> tuple[str, str]:
    """Parse ``table=address`` into a session config key and value."""
    name, _, address = text.partition("=")
    config_keys = {table.name: table.address_setting for table in TABLES}
    if name not in config_keys or not address:
        raise ValueError(text)
    return config_keys[name], address


def resolve_rules(strict: bool, overrides: Sequence[InRange]) -> RuleSet:
    """Return the basic or strict rule set with the range ``overrides`` applied."""
    return (STRICT_RULES if strict else BASIC_RULES).including(*overrides)


def get_report_parameters(report: EntryPoint) -> dict[str, inspect.Parameter]:
    """Return a report's parameters, excluding ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(report).parameters.items())[2:])


def parse_report_arguments(
    report: EntryPoint, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, converting each to its parameter's type."""
    parameters = get_report_parameters(report)
    kwargs = {}
    parsers = {
        datetime: moment,
        datetime | None: moment,
        timedelta: seconds,
        int: int,
        float: float,
    }
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in parameters:
            raise SystemExit(
                f"{report.__name__} takes {', '.join(parameters) or 'nothing'}, not {name!r}"
            )
        try:
            kwargs[name] = parsers.get(parameters[name].annotation, str)(text)
        except ValueError as error:
            raise SystemExit(f"{name}: {error}") from None
    return kwargs


_TABLE_HELP = "a folder, or table:[catalog.]namespace.name"
_TOPIC_HELP = "a folder, or kafka://host:port/topic"
_DURATION_OPTION = {"type": seconds, "metavar": "SECONDS"}
_TIMESTAMP_OPTION = {"type": moment, "metavar": "ISO_TIME"}

OPTIONS = {
    "source": {"help": f"the message topic: {_TOPIC_HELP}"},
    "letters": {"help": f"the dead letters: {_TOPIC_HELP}"},
    "bronze": {
        "help": "the folder of the bronze feed, or table:[catalog.]namespace.name"
    },
    "bronze_table": {
        "help": f"a table to keep bronze in, instead of a feed in the root: {_TABLE_HELP}"
    },
    "silver": {"help": f"the silver table: {_TABLE_HELP}"},
    "gold": {"help": f"the gold table: {_TABLE_HELP}"},
    "archive": {"help": f"the table of hourly summaries: {_TABLE_HELP}"},
    "root": {
        "help": "the folder for progress, and for each layer without an address of its own"
    },
    "checkpoint": {"help": "the folder in which the stream keeps its progress"},
    "bookmark": {
        "help": "a folder that records how far silver was read; without it, all is read"
    },
    "out": {"help": "the folder to write the result to"},
    "calibrations": {"help": "a Parquet table of calibrations to apply first"},
    "data_dir": {
        "help": "a snapshot or a deployment's root: one <table>.parquet per table"
    },
    "lease": {
        "help": "refuse to run beside another job with this folder, such as <root>/progress"
    },
    "statement": {"help": "a query in Spark SQL"},
    "name": {"help": "which one to run"},
    "watched": {"help": "the folder that the watch command was given as --out"},
    "argument": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a parameter that the list command shows; times in ISO form, durations in seconds",
    },
    "bronze_format": {"choices": FORMATS, "help": "the file format of the bronze feed"},
    "measure": {
        "action": "append",
        "help": "a measure beyond the usual four; may be repeated",
    },
    "metric": {
        "type": metric_choice,
        "action": "append",
        "metavar": "MEASURE[=STATISTIC,...]",
        "help": f"columns for gold to have from now on, out of {', '.join(STATISTICS)}; may be repeated",
    },
    "table": {
        "type": table_address,
        "action": "append",
        "metavar": "TABLE=ADDRESS",
        "help": "read this table from a catalog, a topic or another folder; may be repeated",
    },
    "rows": {"type": int, "help": "how many rows to print; --out takes all"},
    "folder_minutes": {
        "type": int,
        "help": "how much of a day one folder holds, if the table is new",
    },
    "strict": {
        "action": "store_true",
        "help": "also check temperature, location and status",
    },
    "limit": {
        "type": value_range,
        "action": "append",
        "metavar": "MEASURE=LOW:HIGH",
        "help": "another valid range for a measure; may be repeated",
    },
    "batch_limit": {
        "type": int,
        "help": "the most Kafka messages, or topic files, in one micro-batch",
    },
    "batch_files": {
        "type": int,
        "help": "the most bronze or silver files in one micro-batch",
    },
    "every": {**_DURATION_OPTION, "help": "stay on and start a batch at this interval"},
    "merge_after": {
        **_DURATION_OPTION,
        "help": "merge silver's small files once they are so old; not beside a watch job",
    },
    "window": {**_DURATION_OPTION, "help": "the length of a gold window"},
    "since": {**_TIMESTAMP_OPTION, "help": "the first reading time to replay"},
    "ingested_since": {
        **_TIMESTAMP_OPTION,
        "help": "leave out the ingestion runs before this moment",
    },
    "before": {**_TIMESTAMP_OPTION, "help": "the start of the first hour to keep"},
    "as_of": {
        **_TIMESTAMP_OPTION,
        "help": "the moment to look back from, if not the present",
    },
}
