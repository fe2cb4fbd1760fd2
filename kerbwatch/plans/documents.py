"""Queries over the document feed and the vector store."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.jobs import documents as jobs
from kerbwatch.models.calls import Embedder
from kerbwatch.models.word_hashing import WORD_HASHING, word_count
from kerbwatch.operators import coverage, explain, notes, vector_store
from kerbwatch.operators.alerts import filter_surge_alerts
from kerbwatch.session import new_scratch_path
from kerbwatch.sources.inputs import read_table, repartition_small_input
from kerbwatch.sources.schemas import MESSAGE_VECTOR
from kerbwatch.sources.tables import Table


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's token count and offline embedding (null if it has no tokens)."""
    messages = repartition_small_input(read_table(spark, data_dir, "event_documents"))
    with_token_counts = messages.withColumn("token_count", word_count("document_text"))
    embedded = explain.embed_messages(with_token_counts)
    return embedded.selectExpr("message_id", "document_id", "token_count", "embedding")


def model_embeddings(
    spark: SparkSession, data_dir: str, embedder: Embedder = WORD_HASHING
) -> DataFrame:
    """Store and return each message's vector from ``embedder``, or the error if the call failed."""
    messages = repartition_small_input(read_table(spark, data_dir, "event_documents"))
    return jobs.record_embeddings(
        messages, new_scratch_path(spark, "embeddings"), embedder
    ).read()


def embedding_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw embedding service response into a vector or a failure type."""
    return vector_store.parse_replies(
        repartition_small_input(read_table(spark, data_dir, "embedding_replies"))
    )


def vector_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean vector table from the raw store, with one validated vector per document."""
    raw_vectors = read_table(spark, data_dir, "document_vectors")
    return jobs.rebuild_clean_vectors(
        raw_vectors, new_scratch_path(spark, "vectors")
    ).read()


def vector_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw vectors into a table, then fully refresh it from each document's latest text."""
    table = Table(spark, new_scratch_path(spark, "vectors"), MESSAGE_VECTOR)
    raw_vectors = read_table(spark, data_dir, "document_vectors")
    table.replace(raw_vectors.withColumnRenamed("vector_id", "message_id"))
    latest_documents = notes.get_latest_documents(
        read_table(spark, data_dir, "event_documents")
    )
    return jobs.index_messages(latest_documents, table.path).read()


def vector_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new embeddings into the clean vector table and return rows with their merge result."""
    target_path = new_scratch_path(spark, "vectors")
    table = jobs.rebuild_clean_vectors(
        read_table(spark, data_dir, "document_vectors"), target_path
    )
    report = jobs.merge_replies(
        repartition_small_input(read_table(spark, data_dir, "embedding_replies")),
        read_table(spark, data_dir, "event_documents"),
        target_path,
    )
    merged = table.read().select("document_id", "chunk", "embedding")
    return merged.join(report.changes, "document_id", "left").fillna(
        {"merge_result": "kept"}
    )


def vector_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw store's row counts, document counts and dimensions by audit finding."""
    return vector_store.audit(read_table(spark, data_dir, "document_vectors"))


def vector_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sync status between the feed and the vector store."""
    return vector_store.detect_drift(
        read_table(spark, data_dir, "event_documents"),
        read_table(spark, data_dir, "document_vectors"),
    )


def event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's event name, attendance and time ranges, one row per range."""
    messages = read_table(spark, data_dir, "event_documents").filter(
        "document_text IS NOT NULL"
    )
    return notes.explode_ranges(
        notes.with_event_facts(messages, "document_text")
    ).selectExpr(
        "message_id", "range_no", "document_id", "event_name", "span.*", "attendance"
    )


def knowledge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document coverage per zone, flagging zones with surges but no matching documents."""
    return coverage.zone_coverage(
        read_table(spark, data_dir, "service_zones"),
        notes.get_latest_documents(read_table(spark, data_dir, "event_documents")),
        filter_surge_alerts(read_table(spark, data_dir, "surge_alerts")),
    )


def surge_event_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each surge alert to the current documents that mention its zone and cover its time."""
    candidates = coverage.event_candidates(
        filter_surge_alerts(read_table(spark, data_dir, "surge_alerts")),
        notes.get_latest_documents(read_table(spark, data_dir, "event_documents")),
    )
    return candidates.selectExpr(
        "alert_id", "candidates", "document_id", "event_name", "attendance"
    )
