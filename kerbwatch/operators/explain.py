"""Explain surges by building a search query, retrieving documents and generating a reason."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, from_utc_timestamp, isnotnull

from kerbwatch.functions import clock, event_notes, wording
from kerbwatch.models.calls import Embedder, Model, embed, generate
from kerbwatch.models.word_hashing import WORD_HASHING
from kerbwatch.operators import notes, search
from kerbwatch.session import staged


def with_minute(surges: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``surge_minute``: the minute of the day of ``window_time``, in UTC or ``time_zone``."""
    if time_zone is None:
        return surges.withColumn("surge_minute", clock.minute_of_day("window_time"))
    localised = surges.withColumn(
        "_local", from_utc_timestamp("window_time", time_zone)
    )
    return localised.withColumn("surge_minute", clock.minute_of_day("_local")).drop(
        "_local"
    )


def with_question(surges: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``surge_minute`` and ``question``, the query used to search the documents."""
    return with_minute(surges, time_zone).withColumn(
        "question", wording.format_question("surge_minute")
    )


def with_description(surges: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``daypart``, ``uplift_pct`` and the ``description`` of each surge."""
    with_metrics = with_minute(surges, time_zone).withColumns(
        {
            "daypart": clock.daypart("surge_minute div 60"),
            "uplift_pct": wording.uplift_pct(),
        }
    )
    return with_metrics.withColumn(
        "description", wording.format_description("surge_minute", "uplift_pct")
    )


def with_prompt(surges_with_hits: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add the ``context`` built from ``hits`` and the ``prompt`` asking for the surge's cause."""
    described = with_description(surges_with_hits, time_zone)
    return described.withColumn("context", wording.context("hits")).withColumn(
        "prompt", wording.prompt()
    )


def embed_messages(messages: DataFrame, embedder: Embedder = WORD_HASHING) -> DataFrame:
    """Embed each message as one ``chunk``, adding its ``embedding`` or an ``error`` on failure."""
    return embed(
        messages.withColumnRenamed("document_text", "chunk"), "chunk", embedder
    )


def embed_questions(
    surges_with_questions: DataFrame, embedder: Embedder = WORD_HASHING
) -> DataFrame:
    """Return each distinct ``question`` with its ``embedding``.

    A question depends only on zone and time of day, so a zone has at most a few hundred of them,
    regardless of its surge count. An embedding error fails the job, since the affected surges would
    otherwise be recorded as having no event.
    """
    num_partitions = surges_with_questions.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        surges_with_questions.select("question").distinct().repartition(num_partitions)
    )
    # Sort so that questions in the same search batch use the same few embedding dimensions.
    questions = repartitioned.sortWithinPartitions("question")
    return embed(questions, "question", embedder).selectExpr(
        "question",
        "coalesce(embedding, raise_error('a question failed: ' || error)) AS embedding",
    )


def with_notes(
    hits: DataFrame, texts: DataFrame | search.Lookup, key: str
) -> DataFrame:
    """Add each hit's ``document_id``, ``chunk`` and the event facts extracted from that chunk."""
    documents = (
        texts.select(key, "document_id", "chunk")
        if isinstance(texts, DataFrame)
        else texts
    )
    return search.with_documents(
        hits.drop("document_id"),
        documents,
        key,
        lambda df: notes.with_event_facts(df, "chunk"),
    )


def active_ranges(surge_hits: DataFrame) -> DataFrame:
    """Explode hits from ``with_notes`` into one row per time range covering the surge's minute."""
    spans = notes.explode_ranges(with_minute(surge_hits))
    return spans.filter(event_notes.contains_minute("span", "surge_minute"))


def with_cause(surges: DataFrame, hits: DataFrame, query_key: str) -> DataFrame:
    """Add ``hits``, ``event_driven`` and an ``anomaly_reason`` to surges with a ``surge_minute``.

    A surge is event-driven if one of its hits from ``with_notes`` has a time range that covers it.
    The reason names the highest-ranked matching event.
    """
    matched = search.with_hits(surges, hits, query_key)
    with_event = matched.withColumn(
        "event", event_notes.first_active_event("hits", "surge_minute")
    )
    return with_event.withColumns(
        {
            "event_driven": isnotnull("event"),
            "anomaly_reason": wording.format_reason("event", "hits"),
        }
    )


def enrich(
    surges: DataFrame,
    vectors: DataFrame,
    embedder: Embedder = WORD_HASHING,
    llm: Model | None = None,
    time_zone: str | None = None,
    index_search: Callable[[DataFrame], DataFrame] | None = None,
    text_lookup: search.Lookup | None = None,
) -> DataFrame:
    """Add each surge's nearest chunks and their ids, ``event_driven`` and an ``anomaly_reason``.

    ``vectors`` must come from the same ``embedder``. Times of day are interpreted in ``time_zone``,
    UTC by default. If ``llm`` is given, its response to the surge's prompt replaces the templated
    reason; failed calls keep the templated reason and set ``writer_error``. The search is exact
    unless ``index_search`` is given, which maps questions to hits in ``vectors``. Chunk text is
    also read from ``vectors`` unless ``text_lookup`` is given.
    """
    surges_with_questions = with_question(surges, time_zone)
    queries = embed_questions(surges_with_questions, embedder)
    targets = vectors.select("message_id", "embedding")
    hits = (
        search.find_nearest_neighbours(queries, targets)
        if index_search is None
        else index_search(staged(queries))
    )
    explained = with_cause(
        surges_with_questions,
        with_notes(hits, text_lookup or vectors, "message_id"),
        "question",
    )
    if llm is not None:
        responses = generate(with_prompt(explained, time_zone), ["prompt"], llm)
        explained = responses.withColumn(
            "anomaly_reason", coalesce("answer", "anomaly_reason")
        )
    return explained.selectExpr(
        *surges.columns,
        "anomaly_reason",
        *search.flatten_hits({"chunk": "chunk"}),
        "event_driven",
        "string(NULL) AS writer_error" if llm is None else "error AS writer_error",
        "hits.message_id AS hit_message_ids",
        "hits.score AS hit_scores",
    )
