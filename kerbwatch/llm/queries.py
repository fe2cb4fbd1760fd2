"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from kerbwatch.llm import (
    best_fit,
    credentials,
    decontamination,
    near_duplicates,
    packing,
    repeats,
    syncmers,
    tokens,
    toxicity,
)
from kerbwatch.llm.encoders import load_encoder

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
END_ID, PAD_ID = 2, 50_256


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, conversations or pages."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs_df: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on ``docs_df``, excluding holdout labels."""
    labels_df = read(docs_df.sparkSession, data_dir, "labels")
    return toxicity.train_model(docs_df, labels_df.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs_df = read(spark, data_dir, "documents")
    scores_df = toxicity.score_toxicity(
        docs_df, train_toxicity_model(docs_df, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing repeated substrings of at least 400 bytes."""
    return repeats.remove_repeats(
        read(spark, data_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rule matches."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    base_spans = F.filter(
        "spans", lambda span: span["rule"] < len(credentials.BASE_RULES)
    )
    return credentials.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in credentials.BASE_RULES),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 85% similarity threshold on three-word shingles."""
    minhash = near_duplicates.TensoredMinHash(shingle_words=3, similarity=0.85)
    return near_duplicates.find_duplicate_groups(
        read(spark, data_dir, "documents"), minhash
    )


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and score its similarity to a half-replaced copy and the next text."""
    anchors, edited_anchors, next_anchors = map(
        col, ("anchors", "edited_anchors", "next_anchors")
    )
    return syncmers.evaluate_splice_edits(read(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_chars").cast("bigint"),
        sha2("edited", 256).alias("edited_sha256"),
        syncmers.serialize_anchors(anchors).alias("fingerprint"),
        syncmers.serialize_anchors(edited_anchors).alias("edited_fingerprint"),
        syncmers.jaccard_similarity(anchors, edited_anchors).alias("near_edited"),
        syncmers.jaccard_similarity(anchors, next_anchors).alias("near_next"),
        syncmers.shared_extent(anchors, edited_anchors)["last"].alias(
            "last_intact_anchor"
        ),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context limit."""
    counts_df = tokens.count_tokens(
        read(spark, data_dir, "documents"), load_encoder(TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def plan_training_batches(docs_df: DataFrame) -> DataFrame:
    """Plan training batches for ``docs_df`` using exact token counts."""
    return packing.plan_batches(tokens.count_tokens(docs_df, load_encoder(TOKENIZER)))


def build_training_batches(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Build padded token id batches for ``docs_df`` from the output of ``plan_training_batches``."""
    return packing.build_padded_batches(
        plan_df, tokens.encode_texts(docs_df, load_encoder(TOKENIZER)), PAD_ID
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to a bucket, batch and slot."""
    return plan_training_batches(read(spark, data_dir, "documents"))


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks and return each chunk's sequence, offset and token id checksum."""
    docs_df = read(spark, data_dir, "documents")
    chunks_df = best_fit.tokenize_and_chunk(
        docs_df, load_encoder(TOKENIZER), END_ID, TOKEN_LIMIT
    )
    return best_fit.pack(
        chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) ids_crc32"), TOKEN_LIMIT
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and exact containment score."""
    docs_df = read(spark, data_dir, "documents")
    benchmark_df = read(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs_df, benchmark_df)
