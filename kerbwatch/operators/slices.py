"""Split events into slices that can be published sequentially without creating late data."""

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from kerbwatch.functions import clock
from kerbwatch.session import staged

SLICE_ROWS = 1_000_000
# Approximate number of records per task when publishing one minute of events.
TASK_ROWS = 10_000


def slice_by_event_time(
    records: DataFrame, slice_rows: int = SLICE_ROWS, task_rows: int = TASK_ROWS
) -> Iterator[DataFrame]:
    """Yield slices of ``records`` in event-time order. Publish each before starting the next.

    A topic has no manifest, so concurrent writers could cause a streaming reader to see late rows.
    Each high-volume minute therefore gets its own slice, partitioned by ``key``: reordering within
    a minute can't close a minute-aligned window. Low-volume minutes are combined into one sorted
    partition of at most ``slice_rows`` rows. The number of slices is thus bounded by the time
    range, regardless of the record count.
    """
    with_minute = records.withColumn(
        "_minute", clock.period_number("event_ts", clock.MINUTE)
    )
    staged_records = staged(with_minute.orderBy("event_ts", "event_id"))
    minute_counts = (
        staged_records.groupBy("_minute").count().orderBy("_minute").toLocalIterator()
    )
    for first, last, num_partitions in _spans(
        minute_counts, slice_rows, min(task_rows, slice_rows)
    ):
        slice_df = staged_records.filter(f"_minute BETWEEN {first} AND {last}").drop(
            "_minute"
        )
        yield slice_df.repartition(num_partitions, "key").sortWithinPartitions(
            "event_ts", "event_id"
        )


def _spans(
    minute_counts: Iterable[tuple[int, int]], slice_rows: int, task_rows: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the first minute, last minute and partition count of each slice."""
    first, last, size = 0, 0, 0
    for minute, count in minute_counts:
        if size and (count > task_rows or size + count > slice_rows):
            yield first, last, 1
            size = 0
        if count > task_rows:
            yield minute, minute, math.ceil(count / task_rows)
        else:
            first = first if size else minute
            last = minute
            size = size + count
    if size:
        yield first, last, 1
