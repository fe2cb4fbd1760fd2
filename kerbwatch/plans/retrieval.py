"""Queries that retrieve documents and use them to explain surges."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.functions import clock, wording
from kerbwatch.jobs import explanations, indexing
from kerbwatch.jobs.compression import CompressedStore
from kerbwatch.models.calls import Model
from kerbwatch.models.offline import QUOTING_WRITER
from kerbwatch.operators import coverage, explain, index, search
from kerbwatch.operators.alerts import filter_surge_alerts
from kerbwatch.session import new_scratch_path
from kerbwatch.sources.inputs import read_table, repartition_small_input

RECALL_CANDIDATE_LIMITS = (20, 100, index.NUM_CANDIDATES)

_HIT_COLUMNS = ("alert_id", "hit_rank", "vector_id", "document_id", "score")


def _read_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_surge_alerts(read_table(spark, data_dir, "surge_alerts"))


def _read_question_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.filter_usable_vectors(
        read_table(spark, data_dir, "question_vectors"), "alert_id"
    )


def _read_document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "document_vectors"))


def _get_hits_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    document_vectors = read_table(spark, data_dir, "document_vectors")
    return explain.with_notes(
        vector_search_exact(spark, data_dir), document_vectors, "vector_id"
    )


def _get_surge_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _get_hits_with_text(spark, data_dir).join(
        _read_surges(spark, data_dir), "alert_id"
    )


def _get_stored_index(spark: SparkSession, data_dir: str) -> index.SearchIndex:
    index_path = new_scratch_path(spark, "index")
    indexing.build_index(_read_document_vectors(spark, data_dir), index_path)
    return indexing.open_index(spark, index_path)


def vector_search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three documents by cosine similarity for each question embedding."""
    document_vectors = search.filter_usable_vectors(
        _read_document_vectors(spark, data_dir), "vector_id", "document_id"
    )
    return search.find_nearest_neighbours(
        _read_question_vectors(spark, data_dir), document_vectors
    ).selectExpr(*_HIT_COLUMNS)


def vector_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate top-three search on a stored index, with 500 candidates per question."""
    hits = index.search_index(
        _read_question_vectors(spark, data_dir), _get_stored_index(spark, data_dir)
    )
    return hits.selectExpr(*_HIT_COLUMNS)


def compressed_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top three documents and their text, using 130-byte vector codes."""
    store = CompressedStore(spark, new_scratch_path(spark, "compressed"))
    store.build(_read_document_vectors(spark, data_dir))
    hits = store.search(read_table(spark, data_dir, "question_vectors"))
    return hits.select(
        *_HIT_COLUMNS[:-1], "chunk", "score", "estimated_score", "code_bytes"
    )


def vector_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the index's recall against exact search at several candidate limits."""
    return index.recall_by_limit(
        _read_question_vectors(spark, data_dir),
        _get_stored_index(spark, data_dir),
        vector_search_exact(spark, data_dir),
        RECALL_CANDIDATE_LIMITS,
    )


def vector_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's cell and centroid similarity after clustering converges."""
    assignments = indexing.write_cells(
        _read_document_vectors(spark, data_dir), new_scratch_path(spark, "cells")
    )
    return assignments.selectExpr("vector_id", "cell_id", "cell_size", "similarity")


def top_hits_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every question with its top three hits pivoted into ID, text and score columns."""
    questions = read_table(spark, data_dir, "question_vectors").select("alert_id")
    return search.with_hits(
        questions, _get_hits_with_text(spark, data_dir), "alert_id"
    ).selectExpr(
        "alert_id",
        "size(hits) AS hit_count",
        *search.flatten_hits(
            {"document": "document_id", "chunk": "chunk", "score": "score"}
        ),
    )


def active_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in each surge's retrieved documents whose time range covers the surge."""
    return explain.active_ranges(_get_surge_hits(spark, data_dir)).selectExpr(
        "alert_id",
        "hit_rank",
        "range_no",
        "vector_id",
        "event_name",
        "surge_minute",
        "span.*",
        "attendance",
    )


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per zone, how often retrieved documents mention the zone or are duplicates."""
    return coverage.retrieval_quality(_get_surge_hits(spark, data_dir))


def daypart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surge alert's daypart and its UTC time in 12-hour and 24-hour formats."""
    return explain.with_minute(_read_surges(spark, data_dir)).select(
        "alert_id",
        clock.format_time_12h("surge_minute").alias("clock_12h"),
        clock.format_time_24h("surge_minute").alias("clock_24h"),
        clock.daypart("surge_minute div 60").alias("daypart"),
        clock.daypart_with_hours("surge_minute div 60").alias("period"),
    )


def surge_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each surge's percentage uplift, exactly and in whole multiples of its forecast."""
    return _read_surges(spark, data_dir).select(
        "alert_id",
        "dropoff_count",
        "expected_dropoffs",
        wording.uplift_pct().alias("uplift_pct"),
        wording.uplift_pct(whole_multiples=True).alias("whole_uplift_pct"),
    )


def surge_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surge alert's text description, daypart and uplift over the forecast."""
    descriptions = explain.with_description(_read_surges(spark, data_dir))
    return descriptions.selectExpr("alert_id", "daypart", "uplift_pct", "description")


def retrieval_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the question used as the search query for each surge alert."""
    return explain.with_question(_read_surges(spark, data_dir)).select(
        "alert_id", "question"
    )


def lateral_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each surge alert's question with the offline model."""
    alert_questions = retrieval_text(spark, data_dir)
    return alert_questions.join(
        explain.embed_questions(alert_questions), "question"
    ).selectExpr("alert_id", "question", "embedding")


def surge_document_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three messages nearest to each surge's question using the offline model."""
    messages = repartition_small_input(read_table(spark, data_dir, "event_documents"))
    vectors = (
        explain.embed_messages(messages).filter("error IS NULL").drop("chunk", "error")
    )
    alert_questions = retrieval_text(spark, data_dir)
    hits = alert_questions.join(
        search.find_nearest_neighbours(
            explain.embed_questions(alert_questions), vectors
        ),
        "question",
    )
    return hits.selectExpr(
        "alert_id", "hit_rank", "question", "message_id", "document_id", "score"
    )


def rag_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a RAG prompt asking for the cause of each surge that has a question embedding."""
    questions = read_table(spark, data_dir, "question_vectors")
    surges = _read_surges(spark, data_dir).join(questions, "alert_id", "left_semi")
    surges_with_hits = search.with_hits(
        surges, _get_hits_with_text(spark, data_dir), "alert_id"
    )
    return explain.with_prompt(surges_with_hits).selectExpr(
        "alert_id", "context", "prompt"
    )


def model_explanations(
    spark: SparkSession, data_dir: str, llm: Model = QUOTING_WRITER
) -> DataFrame:
    """Store and return an explanation from ``llm`` for each surge alert with retrieved documents.

    Alerts without hits still get a row, with an error saying that they were not searched.
    """
    surges = _read_surges(spark, data_dir)
    hits = _get_hits_with_text(spark, data_dir)
    prompts = explain.with_prompt(
        search.with_hits(surges, hits, "alert_id")
    ).selectExpr("* EXCEPT (prompt)", "if(size(hits) > 0, prompt, NULL) AS prompt")
    return explanations.record_answers(
        prompts, new_scratch_path(spark, "answers"), llm
    ).read()


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each surge alert's cause from its vector store hits, without a language model."""
    surges_with_cause = explain.with_cause(
        explain.with_minute(_read_surges(spark, data_dir)),
        _get_hits_with_text(spark, data_dir),
        "alert_id",
    )
    return surges_with_cause.selectExpr(
        "alert_id", "event_driven", "anomaly_reason", "size(hits) > 0 AS was_searched"
    )


def enriched_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return surge alerts enriched with their cause and top three document texts."""
    table = explanations.enrich_alerts(
        read_table(spark, data_dir, "surge_alerts"),
        repartition_small_input(read_table(spark, data_dir, "event_documents")),
        new_scratch_path(spark, "enrichment"),
    )
    return table.read().drop("writer_error")
