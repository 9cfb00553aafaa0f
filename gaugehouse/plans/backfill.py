"""Reprocess dead letters after a validation rule is relaxed or a calibration is added."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.rules import BASIC_RULES, RuleSet
from gaugehouse.layers.calibration import calibrate
from gaugehouse.layers.dead_letters import DEAD_LETTER_ORDER
from gaugehouse.layers.silver import append_new_readings, read_rows_processed_at
from gaugehouse.operators.parsing import parse_payloads
from gaugehouse.schemas import DEAD_LETTER, EVENT_COLUMNS, event_schema_of
from gaugehouse.session import cached
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByDay
from gaugehouse.sources.parquet_table import publish
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import Table

# A transform that corrects the measures of readings, preserving every row and column.
Repair = Callable[[DataFrame], DataFrame]


def reprocess_dead_letters(
    dead_letters_df: DataFrame,
    silver: Table,
    still_failing_path: str,
    rules: RuleSet = BASIC_RULES,
    repair: Repair | None = None,
    processed_at: datetime | None = None,
) -> None:
    """Apply the optional ``repair``, then append the dead letters that pass ``rules`` to silver.

    Dead letters are deduplicated per reading, keeping the earliest. Those that still fail are written
    unchanged to a separate table. The append is idempotent: a second run adds nothing.
    """
    parsed_df = parse_payloads(
        dead_letters_df, event_schema_of(silver.prepare().schema)
    )
    with cached(repair(parsed_df) if repair else parsed_df) as readings_df:
        append_new_readings(
            readings_df.filter(rules.passes()), silver, DEAD_LETTER_ORDER, processed_at
        )
        invalid_df = readings_df.filter(~rules.passes()).select(
            DEAD_LETTER.fieldNames()
        )
        publish(invalid_df, still_failing_path, ByDay("msg_time"))


def dead_letter_readmit(
    spark: SparkSession, data_dir: str, lowest_pressure: float = 700.0
) -> DataFrame:
    """Backfill a copy of silver from the dead letters that pass a wider pressure range."""
    return _backfill_copy(
        spark, data_dir, BASIC_RULES.with_limits("pressure", low=lowest_pressure)
    )


def dead_letter_calibration_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of silver from the dead letters that pass validation after calibration."""
    calibrations_df = snapshot.CALIBRATIONS.read(spark, data_dir)
    return _backfill_copy(
        spark, data_dir, BASIC_RULES, lambda df: calibrate(df, calibrations_df)
    )


def _backfill_copy(
    spark: SparkSession, data_dir: str, rules: RuleSet, repair: Repair | None = None
) -> DataFrame:
    work_dir = scratch_folder(spark, "backfill")
    now = datetime.now(UTC)
    silver = snapshot.SILVER.copy(spark, data_dir, work_dir / "silver")
    dead_letters_df = snapshot.DEAD_LETTERS.read(spark, data_dir)
    reprocess_dead_letters(
        dead_letters_df, silver, work_dir / "still_failing", rules, repair, now
    )
    return read_rows_processed_at(silver, now).select(EVENT_COLUMNS)
