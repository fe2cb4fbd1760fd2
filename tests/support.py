"""Builders for small synthetic tables and helpers for comparing results."""

import math
import time
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from kerbwatch.sources.inputs import read_table, stream_table
from kerbwatch.sources.schemas import INPUTS

START = datetime(2025, 3, 8, tzinfo=UTC)
WINDOW = timedelta(minutes=5)
MILLISECOND = timedelta(milliseconds=1)

GALA_DOCUMENT = (
    7,
    "gala",
    "# Night Gala\n\nAt the Quay from 9:00 PM to 2:00 AM, with 12,400 guests.",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def timestamp_at(**offset) -> datetime:
    """Return ``START`` plus the given ``timedelta`` offset."""
    return START + timedelta(**offset)


def window_time(window_index: int) -> datetime:
    """Return the last millisecond of the given window, where window 0 begins at ``START``."""
    return START + (window_index + 1) * WINDOW - MILLISECOND


def make_event(event_ts: datetime = START, **fields) -> dict:
    """Build a drop-off event. The rider's email address is synthetic."""
    return {
        "event_id": "E1",
        "rider_email": "rider@example.test",
        "event_type": "dropoff",
        "zone": "Quay",
        "origin_zone": "Park",
        "destination_zone": "Quay",
        "vehicle_id": "V1",
        "battery_level": 50,
        "ride_duration_minutes": 7.5,
        "ride_cost": 3.25,
        "event_ts": event_ts,
        "published_ts": event_ts,
        **fields,
    }


def make_event_series(counts, first_window: int = 0, **fields) -> list[dict]:
    """Build drop-offs for consecutive windows, with ``counts`` distinct vehicles per window."""
    return [
        make_event(
            START + window_index * WINDOW + n * MILLISECOND,
            **{"vehicle_id": f"V{n}", **fields},
        )
        for window_index, count in enumerate(counts, first_window)
        for n in range(count)
    ]


def make_alert(alert_id: int = 1, window: int = 0, **fields) -> dict:
    """Build a surge alert record."""
    return {
        "alert_id": alert_id,
        "zone": "Quay",
        "window_time": window_time(window),
        "dropoff_count": 41,
        "avg_battery_level": 19,
        "unique_vehicles": 40,
        "expected_dropoffs": 3,
        "upper_bound": 6.5,
        "lower_bound": -0.5,
        "is_surge": True,
        "event_confirmed": None,
        **fields,
    }


def call(
    call_id: int, response: str | None, alert_id: int = 1, window: int = 0, **fields
) -> dict:
    """Build an agent call record containing the response to an alert."""
    ended_ts = window_time(window) + timedelta(seconds=10)
    call_fields = {
        "call_id": call_id,
        "anomaly_reason": "A fair",
        "response": response,
        "ended_ts": ended_ts,
    }
    return {**make_alert(alert_id, window), **call_fields, **fields}


def make_arrow_table(schema: str | dict, records) -> pa.Table:
    """Build an Arrow table from dicts or tuples, given a schema or an input table name."""
    columns = INPUTS[schema] if isinstance(schema, str) else schema
    rows = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=True))
        for r in records
    ]
    fields = [
        (name, _ARROW_TYPES[column_type]) for name, column_type in columns.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark, schema: str | dict, records) -> DataFrame:
    """Build a DataFrame from the same inputs as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts in a deterministic order, with timezone-aware timestamps."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: _sort_key(list(row.values()))
    )


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.selectExpr(*columns))]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(value):
    if isinstance(value, list):
        return True, [_sort_key(item) for item in value[:20]]
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return value is not None, round(value, 6) if isinstance(value, float) else value


def assert_same_rows(actual_df: DataFrame, expected_rows: list[dict]) -> None:
    """Assert row equality, ignoring row order and comparing floats within a tolerance."""
    actual_rows = collect_rows(actual_df)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(
        actual_rows, sorted(expected_rows, key=_sort_key), strict=True
    ):
        assert list(row) == list(expected_row)
        for name, value in row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                ), (name, row)
            else:
                assert value == expected_row[name], (name, row)


class Inbox:
    """A file-based input table; each ``deliver`` call appends one Parquet file."""

    def __init__(self, spark, data_dir: str, name: str):
        self.spark = spark
        self.data_dir = data_dir
        self.name = name
        self.folder = Path(data_dir, f"{name}.parquet")
        self.folder.mkdir(parents=True)

    def deliver(self, records) -> "Inbox":
        file_index = len(list(self.folder.iterdir()))
        temp_path = self.folder / f"_{file_index}"
        pq.write_table(make_arrow_table(self.name, records), temp_path)
        temp_path.rename(self.folder / f"{file_index}.parquet")
        return self

    def read(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, self.name)

    def stream(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, self.name)


def crash_after(monkeypatch, target, method_name: str, job) -> None:
    """Run ``job`` and inject a failure after its first write, before that batch is committed."""
    original_write = getattr(target, method_name)

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(target, method_name, write_and_crash)
        job.catch_up()


def wait_until(condition, queries) -> None:
    """Poll until ``condition`` is true, failing on timeout or if a streaming query terminates."""
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        assert not any(query.awaitTermination(0.1) for query in queries)


def measure_shuffle_bytes(spark, action) -> int:
    """Return the number of shuffle bytes written while running ``action``."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_spark_jobs(spark, action) -> int:
    """Return the number of Spark jobs triggered by ``action``."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
