"""A file-based message log of ride events, for deployments without a broker.

Each publication replaces the log's contents. A single job writes its records as segments covering
consecutive event-time ranges, and its manifest assigns each segment a sequence number.

A consumer starts from the publication that is current on its first run. It then automatically reads
each later publication in order, skipping records that it has already received.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbwatch.operators import resends
from kerbwatch.operators.slices import SLICE_ROWS
from kerbwatch.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    configured,
    scratch_scope,
    small_tasks,
    staged,
)
from kerbwatch.sources import folders
from kerbwatch.sources.feeds import Feed
from kerbwatch.sources.kafka import (
    EventTopic,
    Publication,
    add_event_digest,
    build_record_columns,
)
from kerbwatch.sources.schemas import EVENT, RECORD, to_ddl
from kerbwatch.sources.versions import VersionedFolder, number_of

SEGMENT_SCHEMA = {**RECORD, "event_ts": "timestamp", "last_sent": "int"}
# One row per segment and ``last_sent`` value (the publication in which a record was last sent).
MANIFEST_SCHEMA = {
    "sequence": "int",
    "file_name": "string",
    "bytes": "bigint",
    "last_sent": "int",
    "records": "bigint",
}

_COMPRESSION = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class EventFiles:
    """Parquet-backed equivalent of ``EventTopic`` whose records are streamed in publish order.

    ``options`` such as ``compression`` and ``maxFilesPerTrigger`` are passed to Spark's file writer
    and reader. The log supports one publisher at a time and any number of consumers.
    """

    path: str
    schema_id: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def follow(self, spark: SparkSession, root: str) -> DataFrame:
        """Subscribe the jobs checkpointed under ``root`` and return their record stream."""
        latest_version = max(
            map(number_of, VersionedFolder(spark, self.path).live()), default=1
        )
        metadata = {
            "log": folders.qualify_path(spark, self.path),
            "since": latest_version,
        }
        folders.write_if_absent(
            spark, _get_subscription_path(root), json.dumps(metadata)
        )
        subscription = Subscription.of(spark, root)
        if subscription.log != metadata["log"]:
            raise ValueError(
                f"the jobs under {root} follow another log, {subscription.log}"
            )
        subscription.renew()
        reader = (
            folders.create_stream_reader(spark)
            .schema(to_ddl(SEGMENT_SCHEMA))
            .options(**self.options)
        )
        return (
            subscription.feed.follow(reader)
            .filter(subscription.is_news)
            .select(*RECORD)
        )

    def publish(self, events: DataFrame, slice_rows: int = SLICE_ROWS) -> Publication:
        """Replace the log's contents with ``events``, in segments of up to ``slice_rows`` rows.

        Idempotent: no new version is written if the log already holds exactly these events.
        """
        spark = events.sparkSession
        hash_expr = f"CAST(xxhash64({', '.join(EVENT)}) AS decimal(20, 0))"
        event_count, checksum = events.selectExpr(
            "count(*)", f"sum({hash_expr})"
        ).first()
        marker_name = f"_CONTENTS-{self.schema_id}-{event_count}-{checksum}"
        versions = VersionedFolder(spark, self.path)
        duplicate_count = event_count
        live_versions = versions.live()
        if not any(
            folders.exists(spark, f"{folder}/{marker_name}") for folder in live_versions
        ):
            with (
                configured(
                    spark,
                    SHUFFLE_CLEANUP_SETTINGS
                    | resends.COPARTITIONED_JOIN_CONF
                    | _COMPRESSION,
                ),
                small_tasks(spark, event_count),
                scratch_scope(),
                versions.new_version() as folder,
            ):
                ledger = _read_publication_dataset(
                    spark, live_versions, "ledger", resends.LEDGER_SCHEMA
                )
                bundles = staged(
                    resends.bundle_records(add_event_digest(events), ledger)
                )
                self._write_segments(
                    bundles, folder, math.ceil(event_count / slice_rows), slice_rows
                )
                _manifest(spark, folder).write.parquet(f"{folder}/manifest")
                resends.update_ledger(bundles, number_of(folder)).write.parquet(
                    f"{folder}/ledger"
                )
                folders.create_marker(spark, f"{folder}/{marker_name}")
            duplicate_count = _count_records(
                spark, [folder], f"last_sent != {resends.NEVER_SENT}"
            )
        for feed_name in folders.glob_paths(spark, f"{self.path}/feeds", "[0-9]*"):
            Subscription(spark, self.path, int(feed_name)).renew()
        return Publication(event_count, duplicate_count)

    def _write_segments(
        self, bundles: DataFrame, folder: str, tasks: int, max_records_per_file: int
    ) -> None:
        """Write sorted segments, encoding after the shuffle as encoded records are much larger."""
        sort_keys = "event_ts", "event_id", "bundle"
        tasks = max(tasks, bundles.sparkSession.sparkContext.defaultParallelism)
        partitioned_events = resends.unbundle_records(bundles).repartitionByRange(
            tasks, *sort_keys
        )
        sorted_events = partitioned_events.sortWithinPartitions(*sort_keys)
        records = sorted_events.select(
            *build_record_columns(self.schema_id), "event_ts", "last_sent"
        )
        options = {"maxRecordsPerFile": max_records_per_file, **self.options}
        records.write.options(**options).parquet(f"{folder}/segments")


EventLog = EventTopic | EventFiles


@dataclass(frozen=True)
class Subscription:
    """A subscription shared by the consumers of ``log`` that started at publication ``since``."""

    spark: SparkSession
    log: str
    since: int

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Subscription | None":
        """Load the subscription for the jobs under ``root``, or return ``None`` if absent."""
        if not folders.exists(spark, _get_subscription_path(root)):
            return None
        return cls(
            spark, **json.loads(folders.read_text(spark, _get_subscription_path(root)))
        )

    @property
    def feed(self) -> Feed:
        """The feed of segments to read, with one version per publication."""
        return Feed(self.spark, f"{self.log}/feeds/{self.since}")

    @property
    def is_news(self) -> str:
        """SQL predicate matching records not previously delivered to these consumers."""
        return f"last_sent < {self.since}"

    def repeated(self) -> int:
        """Count the records skipped as duplicates."""
        publications = VersionedFolder(self.spark, self.log).committed(self.since)
        return _count_records(self.spark, publications, f"NOT {self.is_news}")

    def renew(self) -> None:
        """Append missing publications to the feed, skipping segments with no new records.

        Publishers and consumers both call this. They write identical versions, so a race is safe.
        """
        self.feed.declare()
        next_version = self.since + self.feed.edition()
        paths_by_version = {
            number_of(path): path
            for path in VersionedFolder(self.spark, self.log).committed(next_version)
        }
        for version in range(next_version, max(paths_by_version, default=0) + 1):
            segments = (
                self._segments(paths_by_version[version])
                if version in paths_by_version
                else []
            )
            self.feed.add(version - self.since + 1, segments)

    def _segments(self, publication: str) -> list[tuple[str, int]]:
        entries = _read_publication_dataset(
            self.spark, [publication], "manifest", MANIFEST_SCHEMA
        ).filter(self.is_news)
        sorted_segments = sorted(
            set(entries.select("sequence", "file_name", "bytes").collect())
        )
        segments_uri = folders.to_absolute_uri(self.spark, f"{publication}/segments")
        return [(f"{segments_uri}/{name}", size) for _, name, size in sorted_segments]


def _get_subscription_path(root: str) -> str:
    return f"{root}/checkpoints/subscription.json"


def _read_publication_dataset(
    spark: SparkSession, publications: list[str], name: str, schema: dict
) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(
        *(f"{path}/{name}" for path in publications)
    )


def _count_records(spark: SparkSession, publications: list[str], condition: str) -> int:
    entries = _read_publication_dataset(
        spark, publications, "manifest", MANIFEST_SCHEMA
    ).filter(condition)
    return entries.selectExpr("coalesce(sum(records), 0)").first()[0]


def _manifest(spark: SparkSession, publication: str) -> DataFrame:
    """Number the segments by event-time range. Segments that tie contain a single timestamp."""
    records = _read_publication_dataset(
        spark, [publication], "segments", SEGMENT_SCHEMA
    )
    group_keys = (
        col("_metadata.file_name"),
        col("_metadata.file_size").alias("bytes"),
        "last_sent",
    )
    segment_stats = records.groupBy(*group_keys).agg(
        expr("count(*) AS records"),
        expr("min(event_ts) first"),
        expr("max(event_ts) last"),
    )
    file_window = "OVER (PARTITION BY file_name)"
    time_ranges = segment_stats.selectExpr(
        "*", f"min(first) {file_window} AS start", f"max(last) {file_window} AS end"
    )
    ranked_segments = time_ranges.selectExpr(
        "*", "dense_rank() OVER (ORDER BY start, end, file_name) sequence"
    )
    return ranked_segments.select(*MANIFEST_SCHEMA)
