"""Explicit schemas for every input and stored table. No reader infers a schema."""

from pyspark.sql import DataFrame

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Format ``schema`` as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {column_type}" for name, column_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` in order, cast to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {column_type}) AS {name}"
            for name, column_type in schema.items()
        )
    )


# Ride events

EVENT = {
    "event_id": "string",
    "rider_email": "string",
    "event_type": "string",
    "zone": "string",
    "origin_zone": "string",
    "destination_zone": "string",
    "vehicle_id": "string",
    "battery_level": "int",
    "ride_duration_minutes": "double",
    "ride_cost": "double",
    "event_ts": "timestamp",
}
WIRE_EVENT = {**EVENT, "event_ts": "bigint"}
UPLOAD_LINE = {"line_id": "bigint", "file_name": "string", "line": "string"}
LINE_ERROR = {"reject_reason": "string", "field_name": "string"}
REJECTED_LINE = {
    "file_name": "string",
    "position": "bigint",
    "line": "string",
    **LINE_ERROR,
}
RECORD = {"key": "binary", "value": "binary"}
REJECTED_RECORD = {**RECORD, **LINE_ERROR}
QUARANTINED_LINE = {**UPLOAD_LINE, **LINE_ERROR}
INGESTED_EVENT = {"line_id": "bigint", **EVENT}
KEYED_RECORD = {
    "record_key": "string",
    "key_position": "bigint",
    "event_id": "string",
    "event_ts": "timestamp",
    "record_value": "string",
}

# Windows and surges

WINDOW = {"zone": "string", "window_time": "timestamp"}
WINDOW_KEY = list(WINDOW)
METRICS = {
    "dropoff_count": "bigint",
    "avg_battery_level": "int",
    "unique_vehicles": "bigint",
}
WINDOW_METRICS = {**WINDOW, **METRICS}
VEHICLE_AGGREGATE = {
    **WINDOW,
    "vehicle_id": "string",
    "load_no": "bigint",
    "dropoffs": "bigint",
    "battery_total": "bigint",
}
OPEN_WINDOW_AGGREGATE = {
    **WINDOW,
    "vehicle_id": "string",
    "dropoffs": "bigint",
    "battery_total": "bigint",
}
ARRIVED_DROPOFFS = {**WINDOW, "dropoff_count": "bigint"}
SCORED_WINDOW = {
    **WINDOW_METRICS,
    "forecast_value": "double",
    "upper_bound": "double",
    "lower_bound": "double",
    "is_anomaly": "boolean",
}
DECOMPOSED_WINDOW = {
    **SCORED_WINDOW,
    "trend": "double",
    "season": "double",
    "remainder": "double",
}
SURGE = {
    **WINDOW_METRICS,
    "expected_dropoffs": "bigint",
    "upper_bound": "double",
    "lower_bound": "double",
    "is_surge": "boolean",
}
PHASED_SCORE = {**WINDOW_METRICS, "history_size": "bigint", **SURGE, "phase": "string"}
ALERT = {"alert_id": "bigint", **SURGE, "event_confirmed": "boolean"}
INCIDENT = {
    "zone": "string",
    "first_window_time": "timestamp",
    "last_window_time": "timestamp",
    "alerts": "bigint",
    "windows": "bigint",
    "peak_count": "bigint",
    "lowest_battery": "int",
}

# Documents and vectors

VECTOR = {"document_id": "string", "chunk": "string", "embedding": "array<float>"}
MESSAGE_VECTOR = {"message_id": "bigint", **VECTOR}
MESSAGE_TEXT = {"message_id": "bigint", "document_id": "string", "chunk": "string"}
NOTE_VECTOR = {"file_path": "string", **MESSAGE_VECTOR}
FAILED_NOTE = {"file_path": "string", "document_id": "string", "error": "string"}
MESSAGE = {"message_id": "bigint", "document_id": "string", "document_text": "string"}
FAILED_MESSAGE = {**MESSAGE, "error": "string", "status": "string"}
FAILED_EMBEDDING_RESPONSE = {
    "reply_id": "bigint",
    "message_id": "bigint",
    "finding": "string",
}
EMBEDDING_CALL = {**MESSAGE_VECTOR, "error": "string"}
STORED_VECTOR = {"vector_id": "bigint", **VECTOR}
REJECTED_VECTOR = {**STORED_VECTOR, "finding": "string"}
VALIDATED_VECTOR = {"document_id": "string", **STORED_VECTOR, "norm": "double"}

# Explanations and dispatch

EXPLANATION = {
    **WINDOW,
    "dropoff_count": "bigint",
    "expected_dropoffs": "bigint",
    "avg_battery_level": "int",
    "unique_vehicles": "bigint",
    "anomaly_reason": "string",
    "top_chunk_1": "string",
    "top_chunk_2": "string",
    "top_chunk_3": "string",
    "event_driven": "boolean",
    "writer_error": "string",
}
HITS = {"hit_message_ids": "array<bigint>", "hit_scores": "array<double>"}
ENRICHED_ALERT = {"alert_id": "bigint", **EXPLANATION}
ENRICHED_SURGE = {**EXPLANATION, **HITS}
MODEL_RESPONSE = {
    "alert_id": "bigint",
    **WINDOW,
    "anomaly_reason": "string",
    "error": "string",
}
DISPATCH = {
    "estimated_swaps": "bigint",
    "crews_needed": "bigint",
    "crew_ids": "array<string>",
    "priority": "string",
    "move_tasks_suppressed": "boolean",
    "ops_summary": "string",
    "dispatch_json": "string",
    "api_response": "string",
}
SURGE_REQUEST = {**WINDOW, **DISPATCH}
ALERT_REQUEST = {**WINDOW, "alert_id": "bigint", **DISPATCH}
ALERT_ACTION = {**ALERT_REQUEST, **METRICS}
SURGE_ACTION = {
    **WINDOW_METRICS,
    "expected_dropoffs": "bigint",
    **HITS,
    "event_driven": "boolean",
    "anomaly_reason": "string",
    **DISPATCH,
}

# Agents

AGENT_CONTEXT = {
    **WINDOW,
    "dropoff_count": "bigint",
    "avg_battery_level": "int",
    "anomaly_reason": "string",
}
REPORT_SECTIONS = {
    "ops_summary": "string",
    "dispatch_json": "string",
    "api_response": "string",
}
AGENT_ACTION = {"call_id": "bigint", **AGENT_CONTEXT, **REPORT_SECTIONS}
AGENT_REQUEST = {**WINDOW, "dispatch_json": "string", "api_response": "string"}
WORK_ORDER_CALL = {"call_id": "bigint", **WINDOW, "ordered_ts": "timestamp"}
AGENT_NOTICE = {**WINDOW, "message": "string"}
AGENT_RESPONSE = {
    "outcome": "string",
    "rounds": "int",
    "response": "string",
    **REPORT_SECTIONS,
    "error": "string",
    "attempts": "int",
    "failed_ts": "timestamp",
}
ALERT_RESPONSE = {"alert_id": "bigint", **WINDOW, **AGENT_RESPONSE}
SURGE_RESPONSE = {**AGENT_CONTEXT, **AGENT_RESPONSE}
SURGE_REPORT = {**AGENT_CONTEXT, **REPORT_SECTIONS}

# Schemas of the input tables in a data folder, by table name.
INPUTS = {
    "ride_events": {**EVENT, "published_ts": "timestamp"},
    "ride_event_lines": UPLOAD_LINE,
    "service_zones": {"zone": "string", "city": "string", "time_zone": "string"},
    "swap_crews": {"crew_id": "string", "zone": "string", "available": "boolean"},
    "markdown_files": {"file_path": "string", "content": "string"},
    "event_documents": MESSAGE,
    "document_vectors": STORED_VECTOR,
    "embedding_replies": {
        "reply_id": "bigint",
        "message_id": "bigint",
        "http_status": "int",
        "body": "string",
    },
    "surge_alerts": ALERT,
    "question_vectors": {"alert_id": "bigint", "embedding": "array<float>"},
    "agent_calls": {
        "call_id": "bigint",
        "alert_id": "bigint",
        **AGENT_CONTEXT,
        "response": "string",
        "ended_ts": "timestamp",
    },
}
