"""Assign crews to successive surges without double-booking a crew that is still busy."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from kerbwatch.functions import clock
from kerbwatch.operators.dispatch import with_roster

BUSY_SECONDS = 30 * clock.MINUTE


def book_crews(
    decisions: DataFrame, crews: DataFrame, busy_seconds: int = BUSY_SECONDS
) -> DataFrame:
    """Assign each surge, in time order, the first crews in its zone that are free at that time.

    ``decisions`` has one row per zone and window, so a zone's row count grows only with time. Each
    booking depends on the earlier ones in its zone. Zones are processed in parallel: a task streams
    through its sorted rows, and its only state is when each of the current zone's crews is free.
    """
    busy_micros = busy_seconds * 1_000_000

    def book_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_zone, busy_until = None, {}
        for batch in batches:
            booked_indices = []
            for zone, window_micros, crews_needed, roster_size in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if zone != current_zone:
                    current_zone, busy_until = zone, {}
                free_indices = (
                    i
                    for i in range(roster_size)
                    if busy_until.get(i, window_micros) <= window_micros
                )
                booked_indices.append(list(islice(free_indices, crews_needed)))
                busy_until.update(
                    dict.fromkeys(booked_indices[-1], window_micros + busy_micros)
                )
            yield batch.append_column(
                "places", pa.array(booked_indices, pa.list_(pa.int32()))
            )

    demand = with_roster(decisions, crews).selectExpr(
        "zone",
        "unix_micros(window_time) AS micros",
        "crews_needed",
        "size(roster) AS staff",
    )
    sorted_demand = demand.repartition("zone").sortWithinPartitions("zone", "micros")
    bookings = sorted_demand.mapInArrow(
        book_partition,
        "zone string, micros bigint, crews_needed bigint, staff int, places array<int>",
    )
    return with_roster(bookings, crews).selectExpr(
        "zone",
        "timestamp_micros(micros) AS window_time",
        "crews_needed",
        "transform(places, place -> roster[place]) AS crew_ids",
        "crews_needed - size(places) AS shortfall",
    )
