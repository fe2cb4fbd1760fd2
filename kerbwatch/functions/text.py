"""String helpers for whitespace trimming, templating and substring matching."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, format_string, lit, nullif

# All Unicode whitespace characters; the highest is the ideographic space (U+3000).
WHITE_SPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def format_template(template: str, **values: Column | str) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with the column passed as ``name``."""
    placeholders = {
        name: f"%{position}$s" for position, name in enumerate(values, start=1)
    }
    return format_string(
        template.replace("%", "%%").format(**placeholders), *values.values()
    )


def contains_ignore_case(text: str, substring: str) -> Column:
    """Check if ``text`` contains the literal ``substring``, ignoring case. False for null text."""
    return expr(f"coalesce(contains(lower({text}), lower({substring})), false)")
