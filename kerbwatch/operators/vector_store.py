"""Validation, deduplication and reconciliation of the vector store against the document feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from kerbwatch.functions import strict_json, vectors
from kerbwatch.functions.vectors import DIMENSIONS
from kerbwatch.operators.keyed import greatest_per_key


def with_validation_finding(
    stored_vectors: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Add a ``finding`` column with each row's first validation error, or ``ok``."""
    fallback_finding = expr("""CASE
            WHEN document_id IS NULL THEN 'no_id'
            WHEN chunk IS NULL THEN 'no_chunk'
            ELSE 'ok'
        END""")
    vector_error = vectors.vector_validation_error("embedding", dimensions)
    return stored_vectors.withColumn(
        "finding", coalesce(vector_error, fallback_finding)
    )


def audit(stored_vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Summarize row counts, document counts and vector dimensions by validation finding."""
    return (
        with_validation_finding(stored_vectors, dimensions)
        .groupBy("finding")
        .agg(
            expr("count(*) AS stored_rows"),
            expr("count(DISTINCT document_id) AS documents"),
            expr("min(array_size(embedding)) AS min_dimensions"),
            expr("max(array_size(embedding)) AS max_dimensions"),
        )
    )


def with_norm(df: DataFrame) -> DataFrame:
    """Add a ``norm`` column with the magnitude of ``embedding``."""
    return df.withColumn("norm", vectors.norm("embedding"))


def get_latest_valid_rows(findings: DataFrame) -> DataFrame:
    """Return the latest valid row for each document, even if a newer invalid row exists."""
    valid_rows = findings.filter("finding = 'ok'").drop("finding")
    return with_norm(greatest_per_key(valid_rows, ["document_id"], ["vector_id"]))


def detect_drift(messages: DataFrame, stored_vectors: DataFrame) -> DataFrame:
    """Classify each document's sync status in the store as missing, stale, current or orphan.

    Texts are compared by SHA-256 digest to avoid shuffling the full text.
    """

    def get_latest_digests(
        df: DataFrame, id_col: str, text_col: str, count_alias: str
    ) -> DataFrame:
        digests = df.filter("document_id IS NOT NULL").selectExpr(
            "document_id", id_col, f"sha2({text_col}, 256) AS digest"
        )
        return digests.groupBy("document_id").agg(
            expr(f"max({id_col}) AS {id_col}"),
            expr(f"max_by(digest, {id_col}) AS {text_col}_digest"),
            expr(f"count(*) AS {count_alias}"),
        )

    source_digests = get_latest_digests(
        messages, "message_id", "document_text", "messages"
    )
    stored_digests = get_latest_digests(
        stored_vectors, "vector_id", "chunk", "stored_copies"
    )
    return source_digests.join(stored_digests, "document_id", "full").selectExpr(
        "document_id",
        "message_id",
        "vector_id",
        "coalesce(stored_copies, 0) AS stored_copies",
        """CASE
            WHEN vector_id IS NULL THEN 'missing'
            WHEN message_id IS NULL THEN 'orphan'
            WHEN document_text_digest <=> chunk_digest THEN 'current'
            ELSE 'stale'
        END AS sync_status""",
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each raw reply into an ``outcome`` and, on success, the vector at ``data[0].embedding``."""
    parsed = replies.withColumn("reply", strict_json.parse_object("body", ["data"]))
    extracted = parsed.selectExpr(
        "*",
        "if(http_status < 400, try_variant_get(reply.data, '$[0].embedding'), NULL) AS found",
    )
    # Use a generator here too, so downstream filters on the vector don't each repeat the conversion.
    converted = extracted.selectExpr(
        "*", f"explode(array({strict_json.float_array_sql('found')})) AS embedding"
    )
    return converted.selectExpr(
        "reply_id",
        "message_id",
        """CASE
            WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN reply IS NULL THEN 'bad_json'
            WHEN embedding IS NULL THEN 'no_embedding'
            ELSE 'ok'
        END AS outcome""",
        "array_size(embedding) AS dimensions",
        "embedding",
    )


def get_latest_vectors(
    parsed_replies: DataFrame, messages: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return each document's latest text with a valid vector in ``parsed_replies``, and that vector."""
    valid_messages = messages.filter(
        "document_id IS NOT NULL AND document_text IS NOT NULL"
    )
    embedded_messages = parsed_replies.filter(
        vectors.is_valid_vector("embedding", dimensions)
    ).join(valid_messages, "message_id")
    document_vectors = embedded_messages.selectExpr(
        "document_id", "message_id", "reply_id", "document_text AS chunk", "embedding"
    )
    latest_vectors = greatest_per_key(
        document_vectors, ["document_id"], ["message_id", "reply_id"]
    )
    return latest_vectors.drop("message_id", "reply_id")
