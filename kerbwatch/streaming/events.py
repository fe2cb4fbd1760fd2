"""Streaming jobs for the event tables: ingestion, deduplication and vehicle state tracking."""

from pyspark.sql import DataFrame

from kerbwatch.operators import fleet, uploads
from kerbwatch.sources import schemas
from kerbwatch.sources.tables import AppendLog, StreamTable, Table
from kerbwatch.streaming.job import StreamJob, foreach_batch


def ingest(lines: DataFrame, root: str) -> StreamJob:
    """Append valid ``lines`` to the ``events`` table and invalid ones to ``quarantine``."""
    spark = lines.sparkSession
    events = StreamTable(spark, f"{root}/events", schemas.INGESTED_EVENT)
    quarantine = StreamTable(spark, f"{root}/quarantine", schemas.QUARANTINED_LINE)
    validated_df = uploads.check_lines(lines)
    stages = [
        events.writer(uploads.valid_lines(validated_df), f"{root}/checkpoints/events"),
        quarantine.writer(
            uploads.rejected_lines(validated_df), f"{root}/checkpoints/quarantine"
        ),
    ]
    return StreamJob(stages, events)


def write_rejected_records(records: DataFrame, root: str) -> StreamJob:
    """Append the ``records`` that ``kafka.decode`` rejected to the ``rejected_records`` table."""
    table = StreamTable(
        records.sparkSession, f"{root}/rejected_records", schemas.REJECTED_RECORD
    )
    return StreamJob(
        [table.writer(records, f"{root}/checkpoints/rejected_records")], table
    )


def deduplicate(events: DataFrame, root: str, period_days: int = 1) -> StreamJob:
    """Append each distinct event once, no matter how late a duplicate arrives.

    Deduplicating in streaming state would grow the state without bound. A duplicate has the same
    event time as its original, so each batch is checked against only the time partitions it touches.
    """
    clean_events = AppendLog(
        events.sparkSession,
        f"{root}/clean_events",
        schemas.EVENT,
        keys=list(schemas.EVENT),
        time_column="event_ts",
        period_days=period_days,
    )
    clean_events.declare()
    stage = foreach_batch(
        events.selectExpr(*schemas.EVENT),
        lambda batch_df: clean_events.append_unseen(batch_df.distinct()),
        f"{root}/checkpoints/clean_events",
    )
    return StreamJob([stage], clean_events)


def track_vehicles(events: DataFrame, root: str) -> StreamJob:
    """Upsert one row per vehicle with its last known zone and battery level.

    Each vehicle's latest event is kept in streaming state, so a late event can't overwrite it.
    """
    states = fleet.vehicle_states(events)
    table = Table(
        events.sparkSession, f"{root}/vehicles", dict(states.dtypes), ["vehicle_id"]
    )
    stage = foreach_batch(states, table.upsert, f"{root}/checkpoints/vehicles")
    return StreamJob([stage.outputMode("update")], table)
