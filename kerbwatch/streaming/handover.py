"""Backfill the stored event log in batch, then resume streaming detection where the backfill ended.

After a cold start, the detector can't flag surges until a zone has warmed up, which takes at least
a day. To avoid that, the backfill saves the state the detector would have at the handover: each
zone's latest counts and the partial aggregates of open windows. The live detector initializes from
that state, so even its first window gets the same score as in a batch run over the whole log.

A seasonal detector would need weeks to learn the seasonality. Its state holds both decomposition
passes over each zone's latest windows, and the open days whose empty windows still need gap filling.
"""

import json
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from kerbwatch.functions import clock
from kerbwatch.functions.clock import SLACK_SECONDS
from kerbwatch.operators import metrics, surges
from kerbwatch.operators.scoring import Detector
from kerbwatch.operators.seasonal import score_decomposed
from kerbwatch.session import scratch_scope, staged
from kerbwatch.sources import folders, schemas
from kerbwatch.sources.schemas import WINDOW_KEY, to_ddl
from kerbwatch.sources.tables import AppendLog, StreamTable
from kerbwatch.sources.versions import VersionedFolder
from kerbwatch.streaming import detection, history, seasonal
from kerbwatch.streaming.job import StreamJob, foreach_batch

_EPOCH = datetime.fromtimestamp(0, UTC)
_MICROS_PER_SECOND = 1_000_000
_SEASONAL_COMPONENTS = dict.fromkeys(["trend", "season", "remainder"], "double")
_ACTIVITY_SCHEMA = {"zone": "string", "event_ts": "timestamp"}


@dataclass(frozen=True)
class Handover:
    """Coordinates a backfill and a live job that share one score table under ``root``.

    The catalog tables are ``<prefix>zone_scores`` for scores and ``<prefix>zone_anomalies`` for surges.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    detector: Detector = Detector()
    slack_seconds: int = SLACK_SECONDS

    @property
    def scores(self) -> AppendLog:
        """The table of closed windows, each with its prediction band and its window time's ``phase``.

        A seasonal detector also stores empty windows and the decomposition components of each count.
        """
        path = f"{self.root}/scores"
        name = f"{self.prefix}zone_scores"
        schema = schemas.PHASED_SCORE | (
            _SEASONAL_COMPONENTS if self.detector.seasonal else {}
        )
        return AppendLog(self.spark, path, schema, WINDOW_KEY, name=name)

    @property
    def surges(self) -> StreamTable:
        """The table of surges from both the backfill and live phases."""
        path = f"{self.root}/surges"
        name = f"{self.prefix}zone_anomalies"
        return StreamTable(self.spark, path, schemas.SURGE, name=name)

    def is_done(self) -> bool:
        """Return whether a backfill has saved its state under ``root``."""
        return bool(self._state.live())

    def backfill(self, events: DataFrame, until: datetime) -> None:
        """Score the ``events`` before the handover at ``until``, and save the state as of that time.

        Windows close by the same watermark rule as in streaming. An interrupted backfill can be
        rerun, and rerunning a completed one is a no-op.
        """
        if until.tzinfo is None:
            raise ValueError("the handover time needs a time zone")
        handover_micros = (until - _EPOCH) // timedelta.resolution
        window_seconds = self.detector.window_seconds
        if not self.is_done() and folders.exists(
            self.spark, f"{self.root}/checkpoints/windows"
        ):
            raise ValueError(f"a detector has run under {self.root} already")
        self.scores.declare()
        if self.is_done():
            if self._stored_time() != handover_micros:
                raise ValueError(f"{self.root} has been handed over at another time")
            return
        past_events = events.filter(f"event_ts < timestamp_micros({handover_micros})")
        latest_micros = past_events.selectExpr(
            f"coalesce(unix_micros(max(event_ts)), {handover_micros})"
        ).first()[0]
        watermark = latest_micros - self.slack_seconds * _MICROS_PER_SECOND
        closed_until = watermark - watermark % (window_seconds * _MICROS_PER_SECOND)
        with scratch_scope(), self._state.new_version() as folder:
            windows = staged(self._closed_windows(past_events, closed_until))
            score_fn = score_decomposed if self.detector.seasonal else surges.score
            self.scores.append_unseen(
                self._judged(score_fn(windows, self.detector), handover_micros)
            )
            self._scorer.state_after(windows, self.detector).write.parquet(
                f"{folder}/histories"
            )
            open_window_events = past_events.filter(
                f"event_ts >= timestamp_micros({closed_until})"
            )
            metrics.aggregate_by_vehicle(
                open_window_events, window_seconds
            ).write.parquet(f"{folder}/open_windows")
            if self.detector.seasonal:
                _get_open_days(past_events, closed_until).write.parquet(
                    f"{folder}/begun_days"
                )
                folders.write_if_absent(
                    self.spark, f"{folder}/closed_millis", str(closed_until // 1000)
                )
            settings = {"handover": handover_micros, **self._settings}
            folders.write_if_absent(
                self.spark, f"{folder}/settings.json", json.dumps(settings)
            )

    def score_live(self, events: DataFrame) -> StreamJob:
        """Score each window of the ``events`` stream as it closes, and append it to ``scores``.

        Events from before the handover belong to the backfill and are skipped.
        """
        settings = self.root, self.detector, self.slack_seconds
        metrics_job, scored_df = detection.score_windows(
            self._later(events), *settings, self._start()
        )
        labeled_df = self._judged(scored_df, self._stored_time())
        self.scores.declare()

        def append_batch(batch_df: DataFrame) -> None:
            self.scores.append_unseen(staged(batch_df))

        stage = foreach_batch(
            labeled_df, append_batch, f"{self.root}/checkpoints/scores"
        )
        return metrics_job.then(StreamJob([stage], self.scores))

    def raise_surges(self) -> StreamJob:
        """Stream surge rows into ``surges``. The job depends only on the ``scores`` catalog table."""
        surges_df = self.scores.follow().filter("is_surge")
        stage = self.surges.writer(surges_df, f"{self.root}/checkpoints/surges")
        return StreamJob([stage], self.surges)

    def live_surges(self) -> DataFrame:
        """Return a stream of the ``surges`` whose window ends after the handover."""
        return self.surges.follow().filter(
            f"window_time >= timestamp_micros({self._stored_time()})"
        )

    def count_arrivals(self, events: DataFrame) -> StreamJob:
        """Count arriving drop-offs. Run this alongside ``score_live`` to track late drop-offs."""
        job = detection.count_arrivals(
            self._later(events), self.root, self.detector.window_seconds
        )

        def seed_open_window_counts() -> None:
            aggregates = self._stored(
                self.spark.read, "open_windows", schemas.OPEN_WINDOW_AGGREGATE
            )
            counts = aggregates.groupBy(*WINDOW_KEY).agg(
                expr("sum(dropoffs) AS dropoff_count")
            )
            job.output.append(job.output.unseen(counts, "carried"), "carried")

        return replace(job, recoveries=[seed_open_window_counts])

    def _later(self, events: DataFrame) -> DataFrame:
        return events.filter(f"event_ts >= timestamp_micros({self._stored_time()})")

    def _closed_windows(self, past_events: DataFrame, closed_until: int) -> DataFrame:
        window_seconds = self.detector.window_seconds
        cutoff_sql = f"timestamp_micros({closed_until})"
        windows = metrics.window_metrics(
            past_events.filter(f"event_ts < {cutoff_sql}"), window_seconds
        )
        if not self.detector.seasonal:
            return windows
        return metrics.fill_gaps(windows, past_events, window_seconds).filter(
            f"window_time < {cutoff_sql}"
        )

    def _judged(self, scored_df: DataFrame, handover_micros: int) -> DataFrame:
        labeled_df = scored_df.selectExpr(
            "*",
            "bigint(round(forecast_value)) AS expected_dropoffs",
            "coalesce(dropoff_count > 0 AND dropoff_count > upper_bound, false) AS is_surge",
            f"if(unix_micros(window_time) < {handover_micros}, 'backfill', 'live') AS phase",
        )
        return schemas.conform_to_schema(labeled_df, self.scores.schema)

    def _start(self) -> detection.InitialState:
        state_schema = {"zone": "string", **self._scorer.STATE}
        histories = self._stored(self.spark.read, "histories", state_schema)
        open_windows = self._stored(
            self.spark.readStream, "open_windows", schemas.OPEN_WINDOW_AGGREGATE
        )
        if not self.detector.seasonal:
            return detection.InitialState(histories, open_windows)
        activity = self._stored(self.spark.readStream, "begun_days", _ACTIVITY_SCHEMA)
        closed_millis = int(
            folders.read_text(self.spark, f"{self._state.current()}/closed_millis")
        )
        return detection.InitialState(
            histories, open_windows, seasonal.OpenDays(activity, closed_millis)
        )

    def _stored(
        self,
        reader: DataFrameReader | DataStreamReader,
        subfolder: str,
        schema: schemas.Schema,
    ) -> DataFrame:
        return reader.schema(to_ddl(schema)).parquet(
            f"{self._state.current()}/{subfolder}"
        )

    @property
    def _scorer(self) -> ModuleType:
        return seasonal if self.detector.seasonal else history

    @property
    def _state(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/handover")

    @property
    def _settings(self) -> dict:
        return {**asdict(self.detector), "slack_seconds": self.slack_seconds}

    def _stored_time(self) -> int:
        stored_settings = json.loads(
            folders.read_text(self.spark, f"{self._state.current()}/settings.json")
        )
        handover_micros = stored_settings.pop("handover")
        if stored_settings != self._settings:
            raise ValueError(
                f"{self.root} was backfilled with other settings: {stored_settings}"
            )
        return handover_micros


def _get_open_days(past_events: DataFrame, closed_until: int) -> DataFrame:
    """Return each zone's first event time on every day that still has an open window."""
    midnight = closed_until - closed_until % (clock.DAY * _MICROS_PER_SECOND)
    recent_events = past_events.filter(f"event_ts >= timestamp_micros({midnight})")
    by_zone_day = recent_events.groupBy(
        "zone", clock.period_number("event_ts", clock.DAY)
    )
    return by_zone_day.agg(F.min("event_ts").alias("event_ts")).select(
        *_ACTIVITY_SCHEMA
    )
