"""The scheduled medallion pipeline: messages to bronze, bronze to silver, silver to gold."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.instants import MINUTE
from gaugehouse.functions.rules import BASIC_RULES, RuleSet
from gaugehouse.layers.bronze import start_ingestion
from gaugehouse.layers.dead_letters import DeadLetterQueue, open_dead_letter_queue
from gaugehouse.layers.gold import Bookmark, refresh_gold, preview_refreshed_gold
from gaugehouse.layers.silver import CleaningJob
from gaugehouse.schemas import BRONZE, with_measures
from gaugehouse.sources import snapshot
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.files import Folder
from gaugehouse.sources.layouts import BRONZE_LAYOUT, GOLD_LAYOUT, SILVER_LAYOUT
from gaugehouse.sources.lease import exclusive
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import Table, open_table, evolve_schema
from gaugehouse.streaming.runner import StreamRun


@dataclass(frozen=True)
class Lake:
    """The layers of one deployment and the checkpoint directory for its jobs."""

    bronze: Feed | Table
    silver: Table
    gold: Table
    letters: DeadLetterQueue
    progress: Folder

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        silver_location: str | None = None,
        gold_location: str | None = None,
        letters: str | None = None,
        measures: Sequence[str] = (),
        bronze_table: str | None = None,
        folder_minutes: int = 60,
    ) -> "Lake":
        """Open the layers under ``root`` using the snapshot layout, unless given explicit locations.

        ``measures`` lists measures to read and store in addition to the default four. If the silver
        table does not exist yet, it is partitioned into intervals of ``folder_minutes``.
        """
        schema = with_measures(BRONZE, measures)
        bronze = Feed(spark, snapshot.BRONZE.path(root), schema)
        if bronze_table:
            evolve_schema(
                bronze := open_table(spark, bronze_table, BRONZE_LAYOUT), schema
            )
        silver_layout = SILVER_LAYOUT.with_grain(minutes=folder_minutes)
        return cls(
            bronze=bronze,
            silver=open_table(
                spark, silver_location or snapshot.SILVER.path(root), silver_layout
            ),
            gold=open_table(
                spark, gold_location or snapshot.GOLD.path(root), GOLD_LAYOUT
            ),
            letters=open_dead_letter_queue(
                spark, letters or snapshot.DEAD_LETTERS.path(root)
            ),
            progress=Folder(spark, f"{root}/progress"),
        )

    @property
    def bookmark(self) -> Bookmark:
        """The high-water mark of silver data aggregated into gold."""
        return Bookmark(Folder(self.progress.spark, self.progress / "gold"))

    def cleaning(self, rules: RuleSet = BASIC_RULES) -> CleaningJob:
        """Create the bronze-to-silver cleaning job."""
        return CleaningJob(self.silver, self.letters, rules)

    def ingest(self, messages: DataFrame) -> None:
        """Ingest messages received since the last run into bronze."""
        run = StreamRun(self.progress / "bronze")
        start_ingestion(messages, self.bronze, run).awaitTermination()

    def clean(self, rules: RuleSet = BASIC_RULES) -> None:
        """Route bronze rows added since the last run to silver or the dead-letter queue.

        They are processed as one batch. Splitting by file could keep a later duplicate instead of the original.
        """
        self.cleaning(rules).follow(
            self.bronze.stream(), StreamRun(self.progress / "silver")
        )

    def aggregate(self, window: timedelta = MINUTE) -> None:
        """Refresh the gold rows affected by readings stored since the last run."""
        refresh_gold(self.silver, self.gold, self.bookmark, window=window)

    def live_metrics(
        self, since: datetime | None = None, window: timedelta = MINUTE
    ) -> DataFrame:
        """Return gold metrics for all current silver readings, including those added since the last refresh."""
        return preview_refreshed_gold(
            self.silver, self.gold, self.bookmark, since, window
        )

    def run_once(
        self,
        messages: DataFrame,
        rules: RuleSet = BASIC_RULES,
        window: timedelta = MINUTE,
    ) -> None:
        """Run the three stages in order, or raise ``LeaseHeldError`` if another run holds the lease.

        If a stage fails, the later ones do not run. Each stage has its own checkpoint, so the next
        run resumes where this one stopped.
        """
        with exclusive(self.progress):
            self.ingest(messages)
            self.clean(rules)
            self.aggregate(window)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the message topic through empty bronze, silver and gold layers, and return gold."""
    lake = Lake.under(spark, scratch_folder(spark, "lake").path)
    lake.run_once(snapshot.MESSAGES.stream(spark, data_dir))
    return lake.gold.read().drop("_processed_at")
