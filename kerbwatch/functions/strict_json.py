"""Strict JSON parsing without type coercion.

Spark's reader accepts single quotes, ignores text after the first value and coerces numbers to
strings, which is too lenient for validation. The accessors here return SQL expressions, so that
many fields can be validated in one projection.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_corrupt')"
)

# Predicates on ``schema_of_variant`` output that match the JSON types each column type accepts.
_TYPE_PREDICATES = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "int": "= 'BIGINT'",
    "bigint": "= 'BIGINT'",
    "double": "LIKE ANY ('BIGINT', 'DOUBLE', 'DECIMAL%')",
}
_NUMERIC_ARRAY_PREDICATE = "RLIKE '^ARRAY<(BIGINT|DOUBLE|DECIMAL[(0-9,)]+|VOID)>$'"

# Regexes for valid JSON literals that are guaranteed to fit each column type.
_SCALAR_PATTERNS = {
    "string": r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"',
    "int": r"-?(?:0|[1-9]\d{0,8})",
    "bigint": r"-?(?:0|[1-9]\d{0,17})",
    "double": r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,20})?",
}


def parse_object(text: str, keys: Iterable[str]) -> Column:
    """Parse ``text`` into a struct with one variant per key; null unless it is one JSON object.

    Keys are case-sensitive, and duplicate keys resolve to the last value. The result comes from a
    one-row generator, which stops the optimizer inlining the parse into every filter on its fields.
    """
    return expr(f"explode_outer({parse_object_array_sql(text, keys)})")


def parse_record(text: str, fields: Mapping[str, str]) -> Column:
    """Parse like ``parse_object``, but return a struct of typed ``fields`` and validation details.

    A field with the wrong type is null. ``absent`` lists the keys that are not present, and
    ``missing`` also includes those set to JSON null.

    Most machine-generated objects contain exactly these fields, in order and simply formatted.
    A regex detects them and routes them to Spark's standard reader, which is several times faster.
    """
    members_pattern = ", ?".join(
        f'"{name}": ?{_SCALAR_PATTERNS[dtype]}' for name, dtype in fields.items()
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    typed_fields = ", ".join(
        f"{scalar(f'found.{name}', dtype)} AS {name}" for name, dtype in fields.items()
    )
    absent_keys = ", ".join(
        f"if(found.{name} IS NULL, '{name}', NULL)" for name in fields
    )
    missing_keys = ", ".join(
        f"if(found.{name} IS NULL OR is_variant_null(found.{name}), '{name}', NULL)"
        for name in fields
    )
    return expr(rf"""explode_outer(if(
            {text} RLIKE r'\A\{{{members_pattern}\}}\r?\z',
            array(struct(
                from_json({text}, '{schema}') AS fields, array() AS absent, array() AS missing)),
            transform(array_compact({parse_object_array_sql(text, fields)}), found -> struct(
                struct({typed_fields}) AS fields,
                array_compact(array({absent_keys})) AS absent,
                array_compact(array({missing_keys})) AS missing))))""")


def parse_object_array_sql(text: str, keys: Iterable[str]) -> str:
    """Return SQL for a single-element array containing the parsed object or null.

    Variants reject duplicate keys unless the session allows them. Input that fails only for that
    reason is parsed again with its overridden keys renamed.
    """
    keys = list(keys)
    fallback_sql = f"transform(array({_rename_duplicate_keys_sql(text)}), unique -> {_try_parse_object_sql('unique', keys)})[0]"
    is_json = f"{_try_parse_object_sql(text, [])} IS NOT NULL"
    return f"array(coalesce({_try_parse_object_sql(text, keys)}, if({is_json}, {fallback_sql}, NULL)))"


def _try_parse_object_sql(text: str, keys: list[str]) -> str:
    """Return SQL for a single parse attempt, which yields null on failure.

    The text is wrapped in a JSON array, followed by a sentinel element containing the text's hash.
    The parser reaches the sentinel only if the object has no trailing content.
    """
    fields = ", ".join(f"{key}: variant" for key in [*keys, "_seal"])
    wrapped_json = (
        f"""concat('{{"_sealed":[', {text}, ',{{"_seal":', xxhash64({text}), '}}]}}')"""
    )
    schema = f"_sealed array<struct<{fields}>>, _corrupt string"
    return f"""transform(
        array(from_json({wrapped_json}, '{schema}', {_OPTIONS})),
        parsed -> if(
            parsed._corrupt IS NULL AND size(parsed._sealed) = 2
                AND try_cast(get(parsed._sealed, 1)._seal AS bigint) = xxhash64({text}),
            get(parsed._sealed, 0),
            NULL))[0]"""


def _rename_duplicate_keys_sql(text: str) -> str:
    """Return SQL that renames all but the last occurrence of each key in each valid JSON object.

    Tokens are scanned in reverse, with a stack of the keys seen in each enclosing object.
    """
    token_pattern = r"""r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[{}]|[^"{}]++'"""
    key = "json_object_keys('{' || token || '0}')[0]"
    popped_stack = "slice(walk.open, 2, size(walk.open))"

    def next_state_sql(stack: str, output_token: str = "token") -> str:
        return f"struct({stack} AS open, {output_token} || walk.tail AS tail)"

    return f"""aggregate(
        reverse(regexp_extract_all({text}, {token_pattern}, 0)),
        struct(CAST(array() AS array<array<string>>) AS open, '' AS tail),
        (walk, token) -> CASE
            WHEN token = '}}' THEN {next_state_sql("array(array()) || walk.open")}
            WHEN token = '{{' THEN {next_state_sql(popped_stack)}
            WHEN token NOT LIKE '"%:' THEN {next_state_sql("walk.open")}
            WHEN array_contains(walk.open[0], {key})
                THEN {next_state_sql("walk.open", """'"_overridden' || length(walk.tail) || '":'""")}
            ELSE {next_state_sql(f"array(walk.open[0] || array({key})) || {popped_stack}")}
        END).tail"""


def scalar(value: str, column_type: str) -> str:
    """Return SQL that casts a variant to ``column_type``; null on type mismatch or overflow."""
    type_matches = f"schema_of_variant({value}) {_TYPE_PREDICATES[column_type]}"
    return f"if({type_matches}, try_cast({value} AS {column_type}), NULL)"


def items(value: str) -> str:
    """Return SQL for the elements of a variant array; null if the value is not an array."""
    return f"try_cast({value} AS array<variant>)"


def float_array_sql(value: str) -> str:
    """Return SQL that converts an all-numeric variant array to 32-bit floats; null otherwise."""
    is_numeric = f"schema_of_variant({value}) {_NUMERIC_ARRAY_PREDICATE}"
    floats = f"if({is_numeric}, from_json(to_json({value}), 'array<float>'), NULL)"
    return f"get(filter(array({floats}), found -> forall(found, item -> item IS NOT NULL)), 0)"
