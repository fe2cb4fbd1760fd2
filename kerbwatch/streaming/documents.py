"""Streaming jobs that index the document feed and enrich surges with explanations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from kerbwatch.functions.vectors import DIMENSIONS, vector_validation_error
from kerbwatch.jobs.documents import (
    failed_messages_table,
    get_embedding_failures,
    rejected_vectors_table,
)
from kerbwatch.jobs.explanations import Explainer
from kerbwatch.jobs.indexing import StoredIndex
from kerbwatch.models.calls import Embedder
from kerbwatch.models.word_hashing import WORD_HASHING
from kerbwatch.operators import explain, vector_store
from kerbwatch.operators.alerts import filter_surge_alerts
from kerbwatch.operators.growth import IndexShape
from kerbwatch.operators.keyed import anti_join_null_safe
from kerbwatch.operators.search import filter_usable_vectors
from kerbwatch.session import cached, staged
from kerbwatch.sources import schemas
from kerbwatch.sources.lookup import LookupTable
from kerbwatch.sources.schemas import Schema
from kerbwatch.sources.tables import AppendLog, BatchLog, StreamTable, Table
from kerbwatch.streaming.job import StreamJob, foreach_batch, foreach_batch_with_id

_RETRIES = "retries"
_ENTRY_SCHEMA = {"entry": "struct<is_added: boolean, id: bigint>"}


def index_documents(
    messages: DataFrame,
    root: str,
    embedder: Embedder = WORD_HASHING,
    texts: LookupTable | None = None,
    name: str | None = None,
) -> StreamJob:
    """Embed ``messages`` into the ``embedded`` table, and stream that into the ``vectors`` table.

    The intermediate table lets the vector table be rebuilt without paying for the model calls again.
    A vector with the wrong dimensions, written there by another model, fails the second stage. Failed
    messages are stored in ``failed_messages_table``. Unless their text caused the failure, they are
    retried after every batch and on every start.

    Each text is written to ``texts`` before its vector becomes searchable. With a ``name``, the
    vectors are written to that catalog table.
    """
    spark = messages.sparkSession
    embedded = BatchLog(
        spark, f"{root}/embedded", schemas.MESSAGE_VECTOR, ["message_id"]
    )
    vectors = StreamTable(spark, f"{root}/vectors", schemas.MESSAGE_VECTOR, name=name)
    failed_table = failed_messages_table(spark, root)

    def embed_and_store(messages_df: DataFrame, batch_id: int | str) -> None:
        results = staged(
            explain.embed_messages(embedded.unseen(messages_df, batch_id), embedder)
        )
        if texts:
            texts.append_unseen(results.filter("error IS NULL").select(*texts.schema))
        embedded.append(results.filter("error IS NULL"), batch_id)
        if not (failures := get_embedding_failures(results)).isEmpty():
            failed_table.upsert(failures)

    def retry_failed_messages() -> None:
        if (
            failed_table.exists()
            and not (
                pending_df := failed_table.read().filter("status = 'waiting'")
            ).isEmpty()
        ):
            embed_and_store(pending_df.selectExpr(*schemas.MESSAGE), _RETRIES)
            recovered_df = anti_join_null_safe(
                pending_df, embedded.unseen(pending_df, _RETRIES), failed_table.keys
            )
            failed_table.upsert(recovered_df.withColumn("status", lit("recovered")))

    def backfill_texts() -> None:
        if texts and not texts.exists():
            texts.replace(embedded.read())

    def embed_batch(batch_df: DataFrame, batch_id: int) -> None:
        if failed_table.exists():
            batch_df = anti_join_null_safe(
                batch_df, failed_table.read(), failed_table.keys
            )
        embed_and_store(batch_df, batch_id)
        retry_failed_messages()

    error_message_sql = (
        f"'expected {embedder.dimensions} values for message ' || message_id"
    )
    validated_df = embedded.follow().filter(
        f"assert_true(size(embedding) = {embedder.dimensions}, {error_message_sql}) IS NULL"
    )
    stages = [
        foreach_batch_with_id(messages, embed_batch, f"{root}/checkpoints/embedded"),
        vectors.writer(validated_df, f"{root}/checkpoints/vectors"),
    ]
    return StreamJob(stages, vectors, [backfill_texts, retry_failed_messages])


def append_to_index(vectors: StreamTable, index: StoredIndex, root: str) -> StreamJob:
    """Stream the rows of ``vectors`` into ``index``, creating an empty index if none exists."""
    index.declare()
    stage = foreach_batch(vectors.follow(), index.extend, f"{root}/checkpoints/index")
    return StreamJob([stage], vectors)


def get_store_index(
    spark: SparkSession, root: str, dimensions: int = DIMENSIONS
) -> StoredIndex:
    """Return the index of a hosted model's vectors. An ``entry`` is a stored row or an added reply."""
    return StoredIndex(
        spark, f"{root}/index", _ENTRY_SCHEMA, dimensions, IndexShape(density=1)
    )


def build_store_index(
    stored: DataFrame, root: str, dimensions: int = DIMENSIONS
) -> int:
    """Build the store index from a raw vector store and return the number of rejected vectors.

    Rejected vectors are written to the ``rejected_vectors_table`` under ``root``.
    """
    spark = stored.sparkSession
    rejected_table = rejected_vectors_table(spark, root)
    validated_df = stored.withColumn(
        "finding", vector_validation_error("embedding", dimensions)
    )
    rejected_table.replace(validated_df.filter("finding IS NOT NULL"))
    get_store_index(spark, root, dimensions).build(_to_index_entries(stored))
    return rejected_table.read().count()


def _to_index_entries(stored: DataFrame) -> DataFrame:
    return stored.selectExpr(
        "struct(false AS is_added, vector_id AS id) AS entry", "embedding"
    )


def index_vectors(
    stored: DataFrame, root: str, dimensions: int = DIMENSIONS
) -> StreamJob:
    """Stream a raw vector store into the store index, creating an empty index if none exists.

    The job's output, ``unusable_vectors``, holds the invalid rows and their validation errors.
    """
    spark = stored.sparkSession
    rejected_table = StreamTable(
        spark, f"{root}/unusable_vectors", schemas.REJECTED_VECTOR
    )
    validated_df = stored.withColumn(
        "finding", vector_validation_error("embedding", dimensions)
    )
    index = get_store_index(spark, root, dimensions)
    index.declare()
    stages = [
        foreach_batch(
            _to_index_entries(stored),
            index.extend,
            f"{root}/checkpoints/indexed_vectors",
        ),
        rejected_table.writer(
            validated_df.filter("finding IS NOT NULL"), f"{root}/checkpoints/unusable"
        ),
    ]
    return StreamJob(stages, rejected_table)


def index_replies(
    replies: DataFrame, root: str, dimensions: int = DIMENSIONS
) -> StreamJob:
    """Stream the vectors in an embedding service's ``replies`` into the store index.

    The job's output, ``failed_replies``, holds the replies with no valid vector and their errors.
    """
    spark = replies.sparkSession
    failed_table = StreamTable(
        spark, f"{root}/failed_replies", schemas.FAILED_EMBEDDING_RESPONSE
    )
    failure_reason = coalesce(
        expr("nullif(outcome, 'ok')"), vector_validation_error("embedding", dimensions)
    )
    parsed_df = vector_store.parse_replies(replies).withColumn(
        "finding", failure_reason
    )
    entries = parsed_df.filter("finding IS NULL").selectExpr(
        "struct(true AS is_added, reply_id AS id) AS entry", "embedding"
    )
    index = get_store_index(spark, root, dimensions)
    stages = [
        foreach_batch(
            entries,
            lambda batch_df: index.extend(staged(batch_df)),
            f"{root}/checkpoints/index",
        ),
        failed_table.writer(
            parsed_df.filter("finding IS NOT NULL"),
            f"{root}/checkpoints/failed_replies",
        ),
    ]
    return StreamJob(stages, failed_table)


def search_store(
    queries: DataFrame, root: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the top store index matches for each valid query vector, with their ``source``."""
    valid_queries = filter_usable_vectors(queries, "alert_id", dimensions=dimensions)
    hits = get_store_index(queries.sparkSession, root, dimensions).search(valid_queries)
    source_sql = "if(entry.is_added, 'added', 'stored') AS source"
    return hits.selectExpr(
        "alert_id", "hit_rank", source_sql, "entry.id AS entry_id", "score"
    )


def explain_surges(
    surges: DataFrame,
    vectors: Table | StreamTable,
    root: str,
    explainer: Explainer = Explainer(),
    schema: Schema = schemas.ENRICHED_ALERT,
    keys: Sequence[str] = ("alert_id",),
    name: str | None = None,
) -> StreamJob:
    """Explain each surge using the ``vectors`` available at the time, and append it to ``enriched``.

    With a ``name``, the table is registered in the catalog under that name.
    """
    enriched = AppendLog(
        surges.sparkSession, f"{root}/enriched", schema, keys, name=name
    )

    def enrich_batch(batch_df: DataFrame) -> None:
        with cached(enriched.unseen(batch_df.distinct())) as new_surges:
            if not new_surges.isEmpty():
                enriched.append(explainer.enrich(new_surges, vectors.read()))

    enriched.declare()
    stage = foreach_batch(
        filter_surge_alerts(surges), enrich_batch, f"{root}/checkpoints/enriched"
    )
    return StreamJob([stage], enriched)
