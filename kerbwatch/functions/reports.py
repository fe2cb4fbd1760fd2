"""Column expressions that format and parse the three-section operator report."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, when

from kerbwatch.functions.text import format_template, null_if_empty, strip

# Section header labels in report order, keyed by column name.
SECTION_LABELS = {
    "ops_summary": "Operations Summary:",
    "dispatch_json": "Dispatch JSON:",
    "api_response": "API Response:",
}
_CODE_FENCES = r"\A```json|```\z"


def report() -> Column:
    """Build the report from the ``ops_summary``, ``dispatch_json`` and ``api_response`` columns."""
    template = "\n\n".join(
        f"{label}\n{{{name}}}" for name, label in SECTION_LABELS.items()
    )
    return format_template(template, **{name: name for name in SECTION_LABELS})


def extract_sections(
    response: str, single_line_summary: bool = False
) -> dict[str, Column]:
    """Extract each section body from ``response``, keyed by column name; null if missing or empty.

    A section starts at its label, which must end its line. It runs to a blank line followed by the
    next label, or to the end of the text for the last section. Code fences are stripped from JSON
    sections. With ``single_line_summary``, a multi-line summary is treated as missing.
    """
    labels = list(SECTION_LABELS.values())
    end_patterns = [rf"\n\n{label}" for label in labels[1:]] + [r"\z"]
    sections = {}
    for (name, label), end_pattern in zip(
        SECTION_LABELS.items(), end_patterns, strict=True
    ):
        body = strip(
            regexp_extract(response, rf"(?sU){label}(?=\s*\n)(.*?){end_pattern}", 1)
        )
        if name != "ops_summary":
            body = strip(regexp_replace(body, _CODE_FENCES, ""))
        elif single_line_summary:
            body = when(~body.contains("\n"), body)
        sections[name] = null_if_empty(body)
    return sections
