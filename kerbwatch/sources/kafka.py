"""Kafka source and sink for ride events, keyed by rider and serialized as JSON or Avro.

Topics need Spark's ``spark-sql-kafka-0-10`` package, and Avro needs ``spark-avro``. Credentials and
producer tuning are passed as ordinary connector options.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    inline_outer,
    isnull,
    length,
    lit,
    sha2,
    startswith,
    struct,
    unhex,
    when,
)
from pyspark.sql.avro.functions import from_avro, to_avro

from kerbwatch.operators import resends, uploads
from kerbwatch.operators.slices import SLICE_ROWS, slice_by_event_time
from kerbwatch.session import scratch_scope, staged
from kerbwatch.sources.schemas import EVENT, RECORD, REJECTED_RECORD, conform_to_schema
from kerbwatch.sources.tables import Table

log = logging.getLogger(__name__)

_AVRO_TIMESTAMP = {"type": "long", "logicalType": "timestamp-millis"}
AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "RideEvent",
        "fields": [
            {
                "name": name,
                "type": _AVRO_TIMESTAMP if column_type == "timestamp" else column_type,
            }
            for name, column_type in EVENT.items()
        ],
    }
)

# Schema registry clients prefix each Avro record with a zero magic byte and a four-byte schema id.
_HEADER_BYTES = 5


def _build_header(schema_id: int) -> Column:
    if not 0 <= schema_id < 2**31:
        raise ValueError(f"{schema_id} can't be the id of a schema")
    return lit(schema_id.to_bytes(_HEADER_BYTES, "big"))


def add_header(record: Column, schema_id: int) -> Column:
    """Prefix an Avro record with the schema registry header."""
    return concat(_build_header(schema_id), record)


def get_header_error(value: str, schema_id: int) -> Column:
    """Return the reject reason for a value's header, or null if it matches ``schema_id``.

    Avro decoding alone can't detect a schema mismatch.
    """
    has_header = startswith(value, lit(b"\0")) & (length(value) >= _HEADER_BYTES)
    return (
        when(startswith(value, _build_header(schema_id)), lit(None))
        .when(has_header, "other_schema")
        .otherwise("malformed")
    )


def strip_header(value: str) -> Column:
    """Return the Avro payload without its schema registry header."""
    return expr(f"substring({value}, {_HEADER_BYTES + 1})")


def encode(events: DataFrame, schema_id: int | None = None) -> DataFrame:
    """Serialize events to ``key`` and ``value``: framed Avro given a ``schema_id``, else JSON."""
    return encode_with_metadata(events, schema_id).select(*RECORD)


def encode_with_metadata(events: DataFrame, schema_id: int | None = None) -> DataFrame:
    """Serialize like ``encode``, adding the publisher's sort columns and the event ``digest``."""
    return add_event_digest(events).select(
        *build_record_columns(schema_id), "event_ts", "event_id", "digest"
    )


def add_event_digest(events: DataFrame) -> DataFrame:
    """Return the event fields at wire (millisecond) precision, with their SHA-256 ``digest``."""
    truncated = events.withColumn(
        "event_ts", expr("timestamp_millis(unix_millis(event_ts))")
    )
    return truncated.select(
        *EVENT, unhex(sha2(uploads.event_json(), 256)).alias("digest")
    )


def build_record_columns(schema_id: int | None = None) -> list[Column]:
    """Build the ``key`` and ``value`` columns of ``encode`` from the event fields."""
    if schema_id is None:
        value = uploads.event_json().cast("binary")
    else:
        value = add_header(to_avro(struct(*EVENT), AVRO_SCHEMA), schema_id)
    return [expr("binary(rider_email) AS key"), value.alias("value")]


def decode(
    records: DataFrame, schema_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Deserialize ``records`` into valid events and rejected records with their reject reason.

    Avro written with a different ``schema_id`` could decode to wrong values, so it is rejected as
    ``other_schema``. Its key and value are preserved and can be decoded again with the right id.
    """
    if schema_id is None:
        validated = uploads.check_lines(
            records.selectExpr("key", "value", "string(value) AS line")
        )
    else:
        header_checked = records.select(
            *RECORD, get_header_error("value", schema_id).alias("fault")
        )
        payload = when(isnull("fault"), strip_header("value"))
        event = from_avro(payload, AVRO_SCHEMA, {"mode": "PERMISSIVE"})
        validated = header_checked.select("*", inline_outer(array(event))).selectExpr(
            "*",
            "coalesce(fault, if(event_id IS NULL, 'malformed', 'valid')) AS verdict",
            "NULL AS field_name",
        )
    events = uploads.valid_lines(validated)
    rejected = uploads.rejected_lines(validated)
    return conform_to_schema(events, EVENT), conform_to_schema(
        rejected, REJECTED_RECORD
    )


@dataclass(frozen=True)
class Publication:
    """The result of a publish: the total record count, and how many were already published."""

    records: int
    repeated: int


@dataclass(frozen=True)
class EventTopic:
    """A message log backed by a Kafka topic. ``options`` are passed through to Spark's connector.

    Spark can't purge a topic. Given a ``ledger`` path, the publisher tracks sent records there and
    skips them in later publishes.
    """

    brokers: str
    name: str = "ride_events"
    schema_id: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    ledger: str | None = None

    def follow(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the topic as a stream, from the earliest offsets unless ``options`` override that.

        A topic consumer needs no state other than its checkpoints under ``root``.
        """
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection,
        }
        return spark.readStream.format("kafka").options(**options).load()

    def publish(self, events: DataFrame, slice_rows: int = SLICE_ROWS) -> Publication:
        """Publish ``events`` in event-time order. A retried task or run may send duplicates."""
        records = encode_with_metadata(events, self.schema_id)
        count = events.count()
        if self.ledger is None:
            log.warning(
                "the topic %s has no ledger; events published again count twice",
                self.name,
            )
            self._send(records, slice_rows)
            return Publication(count, 0)
        ledger_table = Table(events.sparkSession, self.ledger, resends.LEDGER_SCHEMA)
        with scratch_scope():
            bundles = staged(resends.bundle_records(records, ledger_table.read()))
            unsent = resends.unbundle_records(bundles).filter(
                f"last_sent = {resends.NEVER_SENT}"
            )
            self._send(unsent, slice_rows)
            ledger_table.replace(resends.update_ledger(bundles, publication=1))
            return Publication(count, count - unsent.count())

    def _send(self, records: DataFrame, slice_rows: int) -> None:
        for slice_df in slice_by_event_time(records, slice_rows):
            slice_df.select(*RECORD).write.save(
                format="kafka", topic=self.name, **self._connection
            )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}
