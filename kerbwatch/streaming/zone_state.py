"""Stateful processing of a window stream with per-zone array state and optional initial state."""

from collections.abc import Callable, Generator, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbwatch.sources.schemas import METRICS, Schema, to_ddl

# Takes a zone's state and its new windows, with the timestamp in ``micros``. Returns the windows
# with their added columns, and the updated state.
StateUpdateFn = Callable[[Sequence, pd.DataFrame], tuple[pd.DataFrame, list]]

# A micro-batch may contain years of windows for one zone, so limit the number per update call.
WINDOWS_PER_CHUNK = 16_384


def apply_with_zone_state(
    windows: DataFrame,
    step: StateUpdateFn,
    added_schema: Schema,
    state_schema: Schema,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Apply ``step`` to the ``windows`` stream per zone, adding the columns in ``added_schema``.

    ``state_schema`` declares the single array column stored as state. ``initial_state`` is a table
    of zone and that column. It is only read in the query's first micro-batch; after that, state
    comes from the checkpoint.
    """

    def update_zone_state(
        key: tuple, batches: Iterator[pd.DataFrame], group_state: GroupState
    ):
        new_state = yield from _process_in_chunks(
            step, group_state.get[0] if group_state.exists else (), key[0], batches
        )
        group_state.update((new_state,))

    metrics_df = windows.selectExpr(
        "zone", "unix_micros(window_time) AS micros", *METRICS
    )
    output_schema = to_ddl(dict(metrics_df.dtypes) | added_schema)
    by_zone = metrics_df.groupBy("zone")
    # Only transformWithStateInPandas supports initial state, but it requires RocksDB and protobuf.
    if initial_state is None:
        no_timeout = GroupStateTimeout.NoTimeout
        result_df = by_zone.applyInPandasWithState(
            update_zone_state, output_schema, to_ddl(state_schema), "append", no_timeout
        )
    else:
        processor = _ZoneStateProcessor(step, state_schema)
        state_by_zone = initial_state.groupBy("zone")
        result_df = by_zone.transformWithStateInPandas(
            processor, output_schema, "Append", "None", state_by_zone
        )
    return result_df.selectExpr(
        "* EXCEPT (micros)", "timestamp_micros(micros) AS window_time"
    )


def latest(windows: DataFrame, span: int, *columns: str) -> DataFrame:
    """Return (zone, latest): the ``columns`` of each zone's last ``span`` windows, oldest first."""
    recency_rank_sql = (
        "row_number() OVER (PARTITION BY zone ORDER BY window_time DESC) AS _age"
    )
    recent_df = windows.selectExpr("*", recency_rank_sql).where(f"_age <= {span}")
    sorted_windows = sort_array(collect_list(struct("window_time", *columns)))
    return recent_df.groupBy("zone").agg(sorted_windows.alias("latest"))


def _process_in_chunks(
    step: StateUpdateFn,
    state: Sequence,
    zone: str | None,
    batches: Iterator[pd.DataFrame],
) -> Generator[pd.DataFrame, None, Sequence]:
    """Yield a zone's enriched windows in time-ordered chunks and return its updated state.

    A stream can't be sorted, so the numeric columns are buffered here. Rows with the same
    timestamp go to the same ``step`` call.
    """
    buffered = pd.concat(
        (batch.drop(columns="zone") for batch in batches), ignore_index=True
    )
    timestamps = buffered["micros"].drop_duplicates().sort_values()
    for start in range(0, len(timestamps), WINDOWS_PER_CHUNK):
        in_chunk = buffered["micros"].isin(
            timestamps.iloc[start : start + WINDOWS_PER_CHUNK]
        )
        enriched, state = step(
            state, buffered[in_chunk].assign(zone=zone)[["zone", *buffered]]
        )
        yield enriched
    return state


class _ZoneStateProcessor(StatefulProcessor):
    """Applies ``step`` to each zone's windows, resuming from the zone's stored state if any."""

    def __init__(self, step: StateUpdateFn, state_schema: Schema) -> None:
        self.step, self.schema, (self.name,) = step, to_ddl(state_schema), state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(self.name, self.schema)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.state.update((initialState[self.name].iloc[0].tolist(),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues):
        current_state = self.state.get()
        new_state = yield from _process_in_chunks(
            self.step, current_state[0] if current_state else (), key[0], rows
        )
        self.state.update((new_state,))
