"""Parse Markdown notes into documents and extract event facts from document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, regexp_extract, regexp_replace, xxhash64

from kerbwatch.functions import event_notes
from kerbwatch.functions.text import null_if_empty, strip
from kerbwatch.operators.keyed import greatest_per_key

_FRONT_MATTER_DELIMITER = "---"


def _front_matter_value(front_matter: str, key: str) -> Column:
    """Extract the last value set for ``key``, without quotes; null if absent or empty."""
    raw_value = regexp_extract(front_matter, rf"(?sdm)\A.*^{key}:([^\n]*)", 1)
    unquoted = regexp_replace(strip(raw_value), r"""(?s)\A(['"])(.*)\1\z""", "$2")
    return null_if_empty(unquoted)


def parse_notes(files: DataFrame) -> DataFrame:
    """Parse (file_path, content) rows into (file_path, document_id, chunk).

    Front matter lies between a leading ``---`` and the next one. Its ``document_id`` overrides the
    file's stem, and its ``title`` becomes a heading. Each note produces exactly one chunk.
    """
    normalized = files.withColumn("content", regexp_replace("content", r"\r\n?", "\n"))
    sections = normalized.selectExpr(
        "*",
        f"if(startswith(content, '{_FRONT_MATTER_DELIMITER}'), split(content, '{_FRONT_MATTER_DELIMITER}', 3), NULL) AS parts",
    ).selectExpr(
        "*", "if(array_size(parts) = 3, parts[1], '') AS front", "get(parts, 2) AS rest"
    )
    parsed = sections.select(
        "file_path",
        _front_matter_value("front", "document_id").alias("document_id"),
        _front_matter_value("front", "title").alias("title"),
        coalesce(strip("rest"), "content").alias("body"),
    )
    return parsed.selectExpr(
        "file_path",
        r"coalesce(document_id, regexp_replace(file_path, r'\.md\z', '')) AS document_id",
        r"coalesce('# ' || title || '\n\n', '') || body AS chunk",
    )


def with_message_id(notes: DataFrame) -> DataFrame:
    """Add a stable ``message_id`` to each note so that it can be searched like a feed message."""
    return notes.withColumn("message_id", xxhash64("file_path"))


def get_latest_documents(messages: DataFrame) -> DataFrame:
    """Return the latest message for each non-null ``document_id``."""
    keyed_messages = messages.filter("document_id IS NOT NULL")
    return greatest_per_key(keyed_messages, ["document_id"], ["message_id"])


def with_event_facts(documents: DataFrame, text_column: str) -> DataFrame:
    """Add ``event_name``, ``attendance`` and the ``ranges`` array, parsed from ``text_column``."""
    return documents.withColumns(
        {
            "event_name": event_notes.event_name(text_column, fallback="document_id"),
            "attendance": event_notes.extract_attendance(text_column),
            "ranges": event_notes.extract_time_ranges(text_column),
        }
    )


def explode_ranges(facts: DataFrame) -> DataFrame:
    """Explode ``ranges`` into ``span`` and a 1-based ``range_no``, or 0 if a document has none."""
    exploded = facts.selectExpr(
        "* EXCEPT (ranges)", "posexplode_outer(ranges) AS (position, span)"
    )
    return exploded.selectExpr(
        "* EXCEPT (position)", "coalesce(position + 1, 0) AS range_no"
    )
