"""Allocate a city's free crews to its concurrent surges, borrowing across zones as needed.

Each allocation is a matching of crews to the surges' crew slots. In priority order, it maximises
the number of assigned crews, minimises the number of critical surges without a crew, and minimises
the number of borrowed crews.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbwatch.operators.crew_bookings import BUSY_SECONDS
from kerbwatch.session import staged

_ROWS_PER_BATCH = 10_000
_ALLOCATION_COLUMNS = {
    "zone string": pa.string(),
    "micros bigint": pa.int64(),
    "crews_needed bigint": pa.int64(),
    "is_critical boolean": pa.bool_(),
    "crew_ids array<string>": pa.list_(pa.string()),
    "borrowed bigint": pa.int64(),
    "shortfall bigint": pa.int64(),
    "city_shortfall bigint": pa.int64(),
}


class Crew(NamedTuple):
    """A crew and its home zone."""

    crew_id: str
    zone: str


class CrewDemand(NamedTuple):
    """The number of crews required by a zone's surge."""

    zone: str
    crews: int
    is_critical: bool


def match_crews(
    demands: Sequence[CrewDemand], free_crews: Iterable[Crew]
) -> list[list[Crew]]:
    """Return the optimal team for each of the ``demands``, which must be in distinct zones.

    Filling every surge from its own zone gives the maximum matching without borrowing. Any crew
    can serve any surge, so each further step borrows exactly one crew: first for critical surges
    that have none, then for the remaining open slots. Idle crews are used first; a surge gives up
    a spare crew only once they run out. Every step is necessary, so the result is optimal for all
    three objectives. Open slots of critical surges are filled before the others.
    """
    crews_by_zone = defaultdict(list)
    for crew in sorted(free_crews, reverse=True):
        crews_by_zone[crew.zone].append(crew)
    teams = [_take(crews_by_zone[demand.zone], demand.crews) for demand in demands]
    idle = sorted(
        (crew for crews in crews_by_zone.values() for crew in crews), reverse=True
    )
    by_priority = sorted(zip(demands, teams), key=lambda pair: not pair[0].is_critical)

    def pop_spare_crews() -> Iterator[Crew]:
        while idle:
            yield idle.pop()
        for demand, team in reversed(by_priority):
            while len(team) > demand.is_critical:
                yield team.pop()

    unstaffed_critical = [
        team
        for demand, team in by_priority
        if demand.is_critical and demand.crews and not team
    ]
    for team, crew in zip(unstaffed_critical, pop_spare_crews()):
        team.append(crew)
    for demand, team in by_priority:
        team += _take(idle, demand.crews - len(team))
    return teams


def _take(crews: list[Crew], count: int) -> list[Crew]:
    return [crews.pop() for _ in range(min(count, len(crews)))]


def share_crews(
    decisions: DataFrame,
    crews: DataFrame,
    zones: DataFrame,
    busy_seconds: int = BUSY_SECONDS,
) -> DataFrame:
    """Assign ``crew_ids`` to each surge, along with its ``borrowed`` count and ``shortfall``.

    ``decisions`` has one row per zone and window, with ``crews_needed`` and ``is_critical``. An
    available crew can serve any zone in its city; a zone missing from ``zones`` is treated as its
    own city. An assigned crew returns to its home zone after ``busy_seconds``, and unmet demand is
    not carried forward.

    A city's surges are sessionised on gaps of at least ``busy_seconds``. All crews are free after
    such a gap, so sessions (``spell``) are independent and run in parallel. A task streams through
    them in time order, holding one city's roster and one window's surges at a time.
    """
    busy_micros = busy_seconds * 1_000_000
    surges = staged(
        _with_city(decisions, zones).selectExpr(
            "city",
            "unix_micros(window_time) AS micros",
            "zone",
            "crews_needed",
            "is_critical",
        )
    )
    window_spec = "OVER (PARTITION BY city ORDER BY micros)"
    surge_times = surges.select("city", "micros").distinct()
    sessions = surge_times.selectExpr(
        "*",
        f"coalesce(micros - lag(micros) {window_spec} >= {busy_micros}, true) AS opens",
    ).selectExpr("*", f"count_if(opens) {window_spec} AS spell")

    available_crews = _with_city(crews.filter("available AND zone IS NOT NULL"), zones)
    rosters = available_crews.groupBy("city").agg(
        expr("collect_set(struct(crew_id, zone)) AS roster")
    )
    session_headers = (
        sessions.filter("opens")
        .join(rosters, "city", "left")
        .select("city", "spell", "roster")
    )
    session_surges = surges.join(sessions.drop("opens"), ["city", "micros"])
    # A header row has a null timestamp, so it sorts before the surges in its session.
    sorted_sessions = (
        session_surges.unionByName(session_headers, allowMissingColumns=True)
        .repartition("city", "spell")
        .sortWithinPartitions("city", "spell", "micros", "zone")
    )

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        by_session = groupby(rows, itemgetter("city", "spell"))
        allocations = (
            row
            for _, session_rows in by_session
            for row in _allocate_crews(session_rows, busy_micros)
        )
        for chunk in batched(allocations, _ROWS_PER_BATCH):
            columns = list(map(pa.array, zip(*chunk), _ALLOCATION_COLUMNS.values()))
            yield pa.record_batch(
                columns, [column_ddl.split()[0] for column_ddl in _ALLOCATION_COLUMNS]
            )

    return sorted_sessions.mapInArrow(
        allocate_partition, ", ".join(_ALLOCATION_COLUMNS)
    ).selectExpr(
        "zone", "timestamp_micros(micros) AS window_time", "* EXCEPT (zone, micros)"
    )


def _with_city(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``city`` as a struct key, so an unlisted zone can't collide with a city of the same name."""
    joined = df.join(zones.selectExpr("zone", "city AS _listed"), "zone", "left")
    city = expr(
        "struct(_listed IS NOT NULL AS is_listed, coalesce(_listed, zone) AS name)"
    )
    return joined.withColumn("city", city).drop("_listed")


def _allocate_crews(session_rows: Iterator[dict], busy_micros: int) -> Iterator[tuple]:
    roster = [Crew(**crew) for crew in next(session_rows)["roster"] or ()]
    busy_until = {}
    for window_micros, surges in groupby(session_rows, itemgetter("micros")):
        demands = [
            CrewDemand(row["zone"], row["crews_needed"], bool(row["is_critical"]))
            for row in surges
        ]
        teams = match_crews(
            demands,
            (
                crew
                for crew in roster
                if busy_until.get(crew, window_micros) <= window_micros
            ),
        )
        city_shortfall = sum(demand.crews for demand in demands) - sum(map(len, teams))
        for demand, team in zip(demands, teams, strict=True):
            busy_until.update(dict.fromkeys(team, window_micros + busy_micros))
            crew_ids = sorted(crew.crew_id for crew in team)
            borrowed = sum(crew.zone != demand.zone for crew in team)
            shortfall = demand.crews - len(team)
            yield demand.zone, window_micros, demand.crews, demand.is_critical, crew_ids, borrowed, shortfall, city_shortfall
