"""Jobs that load and maintain vector tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kerbwatch.functions.vectors import DIMENSIONS, is_valid_vector
from kerbwatch.models.calls import Embedder, UnusableText, embed
from kerbwatch.models.word_hashing import WORD_HASHING
from kerbwatch.operators import explain, notes, vector_store
from kerbwatch.operators.keyed import anti_join_null_safe
from kerbwatch.session import cached, staged
from kerbwatch.sources import files, schemas
from kerbwatch.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts for one load: existing rows replaced, notes found and rows stored."""

    cleared: int
    found: int
    stored: int

    @property
    def failed(self) -> int:
        """The number of notes that failed to embed."""
        return self.found - self.stored


@dataclass(frozen=True)
class MergeReport:
    """The ``merge_result`` of each upserted ``document_id``, and the number of skipped replies."""

    changes: DataFrame
    failed_replies: int


def note_table(spark: SparkSession, path: str) -> Table:
    """Return the vector table of markdown notes at ``path``."""
    return Table(spark, path, schemas.NOTE_VECTOR)


def failed_notes_table(spark: SparkSession, path: str) -> Table:
    """Return the table of notes that failed in the last load into ``path``, with their errors."""
    return Table(spark, f"{path}/failed", schemas.FAILED_NOTE)


def load_notes(
    spark: SparkSession, source_dir: str, target: str, embedder: Embedder = WORD_HASHING
) -> LoadReport:
    """Overwrite the vector table at ``target`` with the markdown notes in ``source_dir``."""
    table = note_table(spark, target)
    previous_count = table.read().count() if table.exists() else 0
    parsed = notes.with_message_id(
        notes.parse_notes(files.read_notes(spark, source_dir))
    )
    embedded = staged(embed(parsed, "chunk", embedder))
    failed_notes_table(spark, target).replace(embedded.filter("error IS NOT NULL"))
    table.replace(embedded.filter("error IS NULL"))
    report = LoadReport(
        previous_count, found=embedded.count(), stored=table.read().count()
    )
    log.info("loaded notes into %s: %s, %d failed", target, report, report.failed)
    return report


def failed_messages_table(spark: SparkSession, path: str) -> Table:
    """Return the table of messages that the job at ``path`` failed to embed, with their errors.

    ``status`` is ``rejected`` if the text itself is invalid, which an embedder signals by raising
    ``UnusableText``. Any other failure, including a reply with an invalid vector, is marked
    ``waiting`` for a retry, and becomes ``recovered`` once a retry succeeds.
    """
    return Table(
        spark, f"{path}/failed_messages", schemas.FAILED_MESSAGE, ["message_id"]
    )


def get_embedding_failures(embedded: DataFrame) -> DataFrame:
    """Extract the failed rows from ``embed_messages`` output for ``failed_messages_table``."""
    is_permanent = f"chunk IS NULL OR startswith(error, '{UnusableText.__name__}:')"
    return embedded.filter("error IS NOT NULL").selectExpr(
        "*",
        "chunk AS document_text",
        f"if({is_permanent}, 'rejected', 'waiting') AS status",
    )


def index_messages(
    messages: DataFrame, target: str, embedder: Embedder = WORD_HASHING
) -> Table:
    """Overwrite the vector table at ``target`` with the successfully embedded messages.

    Retryable failures are retried once. Remaining failures go to ``failed_messages_table``.
    """
    spark = messages.sparkSession
    table = Table(spark, target, schemas.MESSAGE_VECTOR)
    embedded = staged(
        explain.embed_messages(messages.selectExpr(*schemas.MESSAGE), embedder)
    )
    retryable = (
        get_embedding_failures(embedded)
        .filter("status = 'waiting'")
        .selectExpr(*schemas.MESSAGE)
    )
    if not retryable.isEmpty():
        retried = staged(explain.embed_messages(retryable, embedder))
        embedded = anti_join_null_safe(embedded, retried, ["message_id"]).unionByName(
            retried
        )
    observation = Observation()
    failures = get_embedding_failures(embedded).observe(
        observation, expr("count(*) AS failed")
    )
    failed_messages_table(spark, target).replace(failures)
    table.replace(embedded.filter("error IS NULL"))
    log.info(
        "%d messages couldn't be embedded into %s", observation.get["failed"], target
    )
    return table


def record_embeddings(messages: DataFrame, target: str, embedder: Embedder) -> Table:
    """Store each message's vector or embedding error to avoid repeating paid model calls.

    Later runs call the model only for new or previously failed messages.
    """
    table = Table(
        messages.sparkSession, target, schemas.EMBEDDING_CALL, keys=["message_id"]
    )
    pending = anti_join_null_safe(
        messages, table.read().filter("error IS NULL"), table.keys
    )
    upserted = table.upsert(explain.embed_messages(pending, embedder))
    attempted_count, failed_count = upserted.selectExpr(
        "count(*)", "count(error)"
    ).first()
    log.info("tried to embed %d messages, %d failed", attempted_count, failed_count)
    return table


def clean_vectors_table(spark: SparkSession, path: str) -> Table:
    """Return the clean vector table at ``path``, which has one row per document."""
    return Table(spark, path, schemas.VALIDATED_VECTOR, keys=["document_id"])


def rejected_vectors_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rows rejected by the last rebuild of ``path``, with their findings."""
    return Table(spark, f"{path}/rejected", schemas.REJECTED_VECTOR)


def rebuild_clean_vectors(
    raw_df: DataFrame, target: str, dimensions: int = DIMENSIONS
) -> Table:
    """Rebuild the clean vector table from a raw store.

    Readers see the previous version until the rebuild succeeds.
    """
    spark = raw_df.sparkSession
    findings = vector_store.with_validation_finding(raw_df, dimensions)
    rejected_vectors_table(spark, target).replace(findings.filter("finding != 'ok'"))
    table = clean_vectors_table(spark, target)
    table.replace(vector_store.get_latest_valid_rows(findings))
    return table


def merge_replies(
    replies: DataFrame, messages: DataFrame, target: str, dimensions: int = DIMENSIONS
) -> MergeReport:
    """Upsert the vectors from an embedding service's replies into the clean vector table.

    Replies without a valid vector are counted and skipped; they never delete a document.
    """
    table = clean_vectors_table(replies.sparkSession, target)
    existing = table.read().selectExpr("document_id", "'replaced' AS merge_result")
    with cached(vector_store.parse_replies(replies)) as parsed:
        failed_count = parsed.filter(~is_valid_vector("embedding", dimensions)).count()
        latest = vector_store.get_latest_vectors(parsed, messages, dimensions)
        upserted = table.upsert(
            vector_store.with_norm(latest).selectExpr("*", "NULL AS vector_id")
        )
    log.info("merged replies into %s, skipping %d failed ones", target, failed_count)
    merged = upserted.select("document_id").join(existing, "document_id", "left")
    return MergeReport(merged.fillna({"merge_result": "inserted"}), failed_count)
