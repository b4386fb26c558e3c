"""Streaming ingestion that writes each micro-batch as one load."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least
from pyspark.sql.streaming import StreamingQuery

from eventweir.operators.sessions import with_sessions
from eventweir.plans.ingestion import (
    DEDUP_SCOPES,
    DEFAULT_SETTINGS,
    LoadSettings,
    load_events,
    parse_and_route_messages,
    migrate,
)
from eventweir.sources.replay import ReplaySource
from eventweir.streaming.jobs import Batch, SnapshotStore, StreamingJob
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.folders import Folder

MODES = ("migrate", "run", "update")
DEDUP_RETENTION = timedelta(minutes=12)


class IngestionJob(StreamingJob):
    """Stream messages into a dataset with exactly-once semantics across restarts.

    Events are not buffered until their session closes. The first occurrence is written with its batch and kept
    in state to deduplicate later batches. It is evicted only once both its session end and its arrival time are
    at least ``memory`` old. The state is stored in the checkpoint, which is inside the dataset by default.
    """

    def __init__(
        self,
        dataset: Dataset,
        settings: LoadSettings = DEFAULT_SETTINGS,
        memory: timedelta = DEDUP_RETENTION,
        checkpoint: Folder | None = None,
    ):
        super().__init__(checkpoint or dataset.folder / "checkpoint")
        self.dataset = dataset
        self._settings = settings
        self._memory = memory
        self._rules = {
            "gap_seconds": settings.session_gap.total_seconds(),
            "dedup_scope": settings.dedup_scope,
        }
        self._rules_by_batch = SnapshotStore(self.checkpoint, "rules")
        self._recent_events = SnapshotStore(self.checkpoint, "recent_events")

    def execute(
        self,
        mode: str,
        messages: DataFrame | ReplaySource | None = None,
        interval: str | None = None,
    ) -> StreamingQuery | None:
        """Run the job in one of the ``MODES`` and return the streaming query, if one is started.

        ``migrate`` prepares the dataset. ``run`` starts the job or restarts it with the same rules. ``update``
        replaces a stopped job that had different settings or older code, keeping its progress and dedup state.
        """
        if mode not in MODES:
            raise ValueError(
                f"unknown mode {mode!r}; expected one of {', '.join(MODES)}"
            )
        if mode == "migrate":
            migrate(self.dataset)
            return None
        self.dataset.require_migrated(self.dataset.fallback_table)
        last_rules = self._rules_by_batch.latest().values
        if mode == "run" and last_rules and last_rules != self._rules:
            raise ValueError(
                f"the job at {self.checkpoint.path} runs with {last_rules}; update it to change that"
            )
        if mode == "update" and not self.was_started():
            raise ValueError(f"there is no job to update at {self.checkpoint.path}")
        return self.start(messages, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_and_route_messages(stream, self.dataset)

    def process(self, batch: Batch) -> None:
        settings = self._settings_for(batch)
        if self.dataset.ledger.has(batch.load_id):
            batch.skip()
        previous_events = self._recent_events.latest(before=batch.step).rows
        ledger = load_events(
            batch.rows,
            self.dataset,
            batch.load_id,
            settings,
            previous_events,
            check_input=False,
        )
        if dedup_outcomes := DEDUP_SCOPES[settings.dedup_scope]:
            seen_events = ledger.filter(
                col("outcome").isin(*dedup_outcomes, "duplicate")
            )
            seen_events = seen_events.select(
                "dedup_key", "event_time", "digest", "seq", "arrived_at"
            )
            seen_events = (
                seen_events
                if previous_events is None
                else seen_events.union(previous_events)
            )
            self._recent_events.save(
                batch.step,
                self._worth_remembering(seen_events, ledger, settings.session_gap),
            )

    def _worth_remembering(
        self, seen_events: DataFrame, ledger: DataFrame, gap: timedelta
    ) -> DataFrame:
        max_arrival_time = ledger.select(F.max("arrived_at")).scalar()
        # Cap event time at arrival time so that one producer's clock skew can't close other producers' sessions.
        watermark = (
            least(ledger.select(F.max("event_time")).scalar(), max_arrival_time)
            - self._memory
        )
        is_expired = (col("session_end") <= watermark) & (
            col("arrived_at") <= max_arrival_time - self._memory
        )
        return (
            with_sessions(seen_events, gap)
            .filter(~is_expired.eqNullSafe(True))
            .select(seen_events.columns)
        )

    def _settings_for(self, batch: Batch) -> LoadSettings:
        """Return settings with the rules pinned at the batch's first attempt, so the job can be updated at any time."""
        self._rules_by_batch.save(batch.step, **self._rules)
        rules = self._rules_by_batch.latest().values
        gap = timedelta(seconds=rules["gap_seconds"])
        return replace(
            self._settings, session_gap=gap, dedup_scope=rules["dedup_scope"]
        )
