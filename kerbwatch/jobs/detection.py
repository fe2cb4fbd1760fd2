"""Jobs that maintain the window metrics and surge tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from kerbwatch.functions.clock import WINDOW_SECONDS
from kerbwatch.operators import metrics, surges
from kerbwatch.operators.scoring import Detector
from kerbwatch.session import staged
from kerbwatch.sources import catalog, schemas
from kerbwatch.sources.schemas import WINDOW_KEY
from kerbwatch.sources.tables import AppendLog, Table
from kerbwatch.streaming.job import StreamJob, foreach_batch_with_id


def detect_surges(
    events: DataFrame, target_path: str, detector: Detector = Detector()
) -> Table:
    """Overwrite the surge table at ``target_path`` with the surges detected in ``events``."""
    table = Table(events.sparkSession, target_path, schemas.SURGE)
    table.replace(surges.detect(events, detector))
    return table


def detect_in_catalog(
    events: DataFrame, prefix: str, location: str, detector: Detector = Detector()
) -> str:
    """Update the catalog tables ``<prefix>ride_events`` and ``<prefix>zone_anomalies``.

    Each call inserts the ``events`` not yet in ``ride_events``, comparing only against rows in the
    same time range. Rows appended since the last call, here or through SQL, are then incrementally
    aggregated into the stored window metrics. A new event can change every forecast band after its
    window, so ``zone_anomalies`` is rebuilt from those metrics. The result matches a batch run over
    ``ride_events``, which must be append-only.

    Returns the name of the anomalies table. For continuously updated tables, see
    ``streaming.handover`` and ``streaming.dispatching.run_live``.
    """
    spark = events.sparkSession
    event_table_name = f"{prefix}ride_events"
    surge_table_name = f"{prefix}zone_anomalies"
    catalog.declare_table(
        spark, event_table_name, schemas.EVENT, f"{location}/ride_events"
    )
    new_events, existing_events = schemas.conform_to_schema(
        events, schemas.EVENT
    ), spark.table(event_table_name)
    if not existing_events.isEmpty():
        time_range = (
            new_events.select(agg_fn("event_ts")).scalar() for agg_fn in (F.min, F.max)
        )
        time_filter = col("event_ts").between(*time_range) | isnull("event_ts")
        new_events = new_events.exceptAll(existing_events.filter(time_filter))
    catalog.insert_into(new_events, event_table_name)
    window_seconds = detector.window_seconds
    store = MetricsStore(spark, f"{location}/windows_{window_seconds}s", window_seconds)
    store.follow(spark.readStream.table(event_table_name)).catch_up()
    detected_surges = surges.detect_from_windows(
        store.table.read(), spark.table(event_table_name), detector
    )
    catalog.replace_table_as(
        detected_surges, surge_table_name, f"{location}/zone_anomalies"
    )
    return surge_table_name


@dataclass(frozen=True)
class MetricsStore:
    """Window metrics that are updated incrementally by each load of events.

    Distinct vehicle counts are not additive, so each load's per-vehicle aggregates are stored
    alongside the metrics. A load recomputes only the affected windows.
    """

    spark: SparkSession
    path: str
    window_seconds: int = WINDOW_SECONDS

    @property
    def table(self) -> Table:
        """The metrics table, with the ``first_load`` and ``last_load`` to update each window."""
        schema = {
            **schemas.WINDOW_METRICS,
            "first_load": "bigint",
            "last_load": "bigint",
        }
        return Table(self.spark, f"{self.path}/metrics", schema, WINDOW_KEY)

    @property
    def _tallies(self) -> AppendLog:
        path = f"{self.path}/tallies"
        keys = [*WINDOW_KEY, "vehicle_id", "load_no"]
        return AppendLog(
            self.spark, path, schemas.VEHICLE_AGGREGATE, keys, period_days=7
        )

    def follow(self, events: DataFrame) -> StreamJob:
        """Return a streaming job that applies each micro-batch with its batch id as ``load_no``."""
        stage = foreach_batch_with_id(
            events, self.apply_load, f"{self.path}/checkpoint"
        )
        return StreamJob([stage], self.table)

    def apply_load(self, events: DataFrame, load_no: int) -> None:
        """Merge a load of events into the metrics. Idempotent for a given ``load_no``."""
        aggregates = metrics.aggregate_by_vehicle(events, self.window_seconds)
        aggregates = aggregates.withColumn("load_no", lit(load_no))
        if not self.table.exists():
            self._tallies.append_unseen(aggregates)
            self.table.replace(self._summed(self._tallies.read()))
            return
        staged_aggregates = staged(aggregates)
        self._tallies.append_unseen(staged_aggregates)
        windows = staged_aggregates.select(*WINDOW_KEY).distinct()
        affected_aggregates = self._tallies.read_around(staged_aggregates).join(
            windows, WINDOW_KEY, "left_semi"
        )
        self.table.upsert(self._summed(affected_aggregates))

    @staticmethod
    def _summed(aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy(*WINDOW_KEY).agg(
            *metrics.window_aggregates(vehicles="count(DISTINCT vehicle_id)"),
            expr("min(load_no) AS first_load"),
            expr("max(load_no) AS last_load"),
        )
