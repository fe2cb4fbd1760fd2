"""Match documents to the zones they mention, and measure coverage and retrieval quality."""

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from kerbwatch.functions import clock, event_notes
from kerbwatch.functions.text import contains_ignore_case
from kerbwatch.operators.blocks import compare_all_pairs
from kerbwatch.operators.notes import with_event_facts

NAMES_PER_BLOCK = 50_000


def zone_mentions(
    zones: DataFrame, documents: DataFrame, block_rows: int = NAMES_PER_BLOCK
) -> DataFrame:
    """Return one row per document and distinct ``zone`` in its ``document_text``, ignoring case.

    The document's other columns are preserved. An Aho-Corasick automaton scans each text once per
    block of zone names instead of once per zone.
    """

    def build_matcher(zone_names: pa.Table):
        automaton = ahocorasick.Automaton()
        always_matched = set()
        for name in zone_names["zone"].to_pylist():
            if name:
                automaton.add_word(
                    name.lower(), (*automaton.get(name.lower(), ()), name)
                )
            else:
                always_matched.add(name)
        automaton.make_automaton()

        def find_mentions(chunk: pa.Table) -> pa.Table:
            row_indices, matched_zones = [], []
            for row_index, text in enumerate(chunk["document_text"].to_pylist()):
                matches = automaton.iter(text.lower()) if len(automaton) else ()
                mentions = always_matched.union(
                    *{case_variants for _, case_variants in matches}
                )
                row_indices.extend([row_index] * len(mentions))
                matched_zones.extend(mentions)
            matched_rows = chunk.drop_columns("document_text").take(
                pa.array(row_indices, pa.int64())
            )
            return matched_rows.append_column(
                "zone", pa.array(matched_zones, pa.string())
            )

        return find_mentions

    zone_names = zones.select("zone").filter("zone IS NOT NULL").distinct()
    texts = documents.filter("document_text IS NOT NULL")
    schema = StructType(
        [*texts.drop("document_text").schema, *zone_names.schema]
    ).toNullable()
    return compare_all_pairs(zone_names, texts, build_matcher, schema, block_rows)


def zone_coverage(
    zones: DataFrame, documents: DataFrame, surges: DataFrame
) -> DataFrame:
    """Count documents and surge windows per zone, and flag zones with surges but no documents."""
    mentions = zone_mentions(zones, documents.select("message_id", "document_text"))
    document_counts = mentions.groupBy("zone").agg(expr("count(*) AS documents"))
    surge_counts = surges.groupBy("zone").agg(
        expr("count(DISTINCT window_time) AS surge_windows")
    )
    coverage = (
        zones.select("zone", "city")
        .join(document_counts, "zone", "left")
        .join(surge_counts, "zone", "left")
    )
    return coverage.fillna(0).selectExpr(
        "*", "surge_windows > 0 AND documents = 0 AS uncovered"
    )


def event_candidates(surges: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the number of documents matching each surge's zone and time, and the best-attended event.

    To avoid a many-to-many join, documents are pre-aggregated to one row per zone and minute of
    the day, and surges are joined on that key.
    """
    surges_with_minute = surges.withColumn("minute", clock.minute_of_day("window_time"))
    facts = with_event_facts(documents, "document_text").select(
        "document_text",
        event_notes.to_disjoint_ranges("ranges").alias("ranges"),
        expr(
            "struct(attendance, -message_id AS seniority, document_id, event_name) AS event"
        ),
    )
    candidates_by_range = (
        zone_mentions(surges, facts)
        .selectExpr("zone", "event", "inline(ranges)")
        .groupBy("zone", "start_minute", "end_minute")
        .agg(expr("count(*) AS candidates"), expr("max(event) AS event"))
    )
    candidates_by_minute = (
        candidates_by_range.selectExpr(
            "*", "explode(sequence(start_minute, end_minute - 1)) AS minute"
        )
        .join(
            surges_with_minute.select("zone", "minute").distinct(),
            ["zone", "minute"],
            "left_semi",
        )
        .groupBy("zone", "minute")
        .agg(expr("sum(candidates) AS candidates"), expr("max(event) AS event"))
    )
    return surges_with_minute.join(
        candidates_by_minute, ["zone", "minute"], "left"
    ).selectExpr(
        *surges.columns,
        "coalesce(candidates, 0) AS candidates",
        "event.document_id",
        "event.event_name",
        "event.attendance",
    )


def retrieval_quality(surge_hits: DataFrame) -> DataFrame:
    """Count, per zone, the questions with on-topic hits and those that retrieved a document twice."""
    labelled_hits = surge_hits.withColumn(
        "on_topic", contains_ignore_case("chunk", "zone")
    )
    question_stats = labelled_hits.groupBy("alert_id", "zone").agg(
        expr("bool_or(on_topic AND hit_rank = 1) AS first_on_topic"),
        expr("bool_or(on_topic) AS any_on_topic"),
        expr("count(document_id) > size(collect_set(document_id)) AS repeats"),
        expr("max(score) AS top_score"),
    )
    return question_stats.groupBy("zone").agg(
        expr("count(*) AS questions"),
        expr("count_if(first_on_topic) AS first_on_topic"),
        expr("count_if(any_on_topic) AS any_on_topic"),
        expr("count_if(repeats) AS with_repeats"),
        expr("avg(top_score) AS mean_top_score"),
    )
