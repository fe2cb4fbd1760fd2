"""Secret scanning that links the parts of a credential, using only DataFrame operations.

A usable credential has several parts: an identifier, a secret and an endpoint. Strong patterns are
reported on their own. Weak patterns, such as a user name, a short password or a URL, would produce
too many false positives, so they are reported only when a complementary part occurs nearby in the
same scope. A scope ends at a blank line or at a ``[section]`` header.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from kerbwatch.llm.rows import let, row_key, prepare_texts
from kerbwatch.session import staged

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A regex detection rule. Group 1 of ``pattern`` captures the value and must end the match.

    The value must be at least ``min_length`` long. If ``hints`` are given, every match must contain
    one of them; this substring prefilter skips the regex for most texts.
    """

    kind: str
    role: str
    pattern: str
    hints: tuple[str, ...] = ()
    min_length: int = 0


def _assignment_rule(
    kind: str, role: str, name: str, value: str, min_length: int = 0
) -> Rule:
    return Rule(
        kind,
        role,
        rf"""{name}["']?\x20*[:=]\x20*["']?({value})""",
        (":", "="),
        min_length,
    )


def _keyword_pattern(names: str) -> str:
    """Build a regex for any of ``names`` as a whole word or camelCase suffix (``accessKey``)."""
    return rf"(?=(?i:{names}))(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{names})"


_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
_PLAIN_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
_QUOTED_VALUE_PATTERN = (
    r"""(?<=")[^"\n\[][^"\n]{0,255}+(?=")|(?<=')[^'\n\[][^'\n]{0,255}+(?=')"""
)
_ANY_VALUE_PATTERN = rf"""{_QUOTED_VALUE_PATTERN}|[^\s"',;\[][^\s"',;]*"""

BASE_RULES = (
    _assignment_rule("assign", SECRET, _SECRET_NAME_PATTERN, _PLAIN_VALUE_PATTERN, 6),
    Rule("access", IDENTIFIER, "(AKIA[A-Z0-9]+)", ("AKIA",), 20),
    Rule("hex", SECRET, "([0-9a-f]{24,})"),
)
# "whole_value" captures values containing spaces or symbols, where "assign" stops matching.
STRONG_RULES = (
    *BASE_RULES,
    _assignment_rule(
        "whole_value", SECRET, _SECRET_NAME_PATTERN, _ANY_VALUE_PATTERN, 6
    ),
)
WEAK_RULES = (
    _assignment_rule(
        "account",
        IDENTIFIER,
        _keyword_pattern("user(?:name)?|login|account|(?:client|key)_?id"),
        _ANY_VALUE_PATTERN,
    ),
    Rule("session", IDENTIFIER, r"\b(ASIA[A-Z0-9]{16})\b", ("ASIA",)),
    _assignment_rule(
        "phrase",
        SECRET,
        _keyword_pattern("pass(?:word|wd|phrase)?|pwd|secret|token|key"),
        _ANY_VALUE_PATTERN,
    ),
    Rule("url_password", SECRET, r"://[^\s/:@]*+:([^\s/@]++)(?=@)", ("://",)),
    Rule(
        "opaque",
        SECRET,
        r"(?<![\w+/])((?=[\w+/]{32})(?=[\w+/]*\d)(?=[\w+/]*[A-Z])[\w+/]+=*)",
    ),
    Rule("url", ENDPOINT, r"://(?:[^\s/@]*+@)?+([\w.-]+(?::\d+)?)", ("://",)),
    _assignment_rule(
        "host",
        ENDPOINT,
        _keyword_pattern("host(?:name)?|server|endpoint"),
        r"[\w.-]++(?::\d+)?(?!://)",
    ),
)

_SCOPE_END_RULE = Rule("scope", "scope", r"(\n[ \t\r]*+)(?=[\n\[])")
_RULES = (*STRONG_RULES, *WEAK_RULES, _SCOPE_END_RULE)
_UTF32_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")
_SPANS_SCHEMA = (
    "array<struct<start: bigint, rule: int, end: bigint, kind: string, role: string,"
    " weak: boolean, value_start: bigint, partner_start: bigint>>"
)


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Return (doc_id, spans) for every row, regardless of id; null or clean texts have no spans.

    Each rule produces leftmost, non-overlapping matches. Spans use code point offsets with an
    exclusive ``end``, and are ordered by ``start``, then by rule. Each has a ``kind``, a ``role``, a
    ``weak`` flag, its ``value_start``, and the ``partner_start`` of the first complementary part
    within ``reach`` code points, which is always set for weak spans. Empty input gives no rows.
    """
    scanned = _scan(docs)
    joined = scanned.select("key").join(staged(_spans(scanned, reach)), "key", "left")
    return joined.select(
        "key.doc_id", coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    reach: int = 256,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Return ``docs`` with the values reported by ``find_secrets`` replaced by ``placeholder``.

    If ``length_column`` exists in ``docs``, it is updated for each redacted text. Null texts, null
    ids, duplicate rows and all other columns are preserved.
    """
    rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    rows = rows.join(staged(_spans(_scan(docs), reach)), "key", "left")
    redacted = _redact_spans(col("row.text"), col("spans"), placeholder)
    rows = rows.select(
        "row", when(col("spans").isNotNull(), redacted).alias("redacted")
    )
    updates = {"text": col("redacted"), length_column: length("redacted")}
    columns = {name: col("row")[name] for name in docs.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = coalesce(updates[name], columns[name])
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _scan(docs: DataFrame) -> DataFrame:
    """Scan each text once, keeping only the lengths of its matches and of the gaps before them."""
    credential_matches = concat(*(_find_matches(rule) for rule in _RULES[:-1]))
    all_matches = let(
        credential_matches,
        lambda matches: when(
            size(matches) > 0, concat(matches, _find_matches(_SCOPE_END_RULE))
        ),
    )
    return staged(
        prepare_texts(docs).select(row_key().alias("key"), all_matches.alias("marks"))
    )


def _find_matches(rule: Rule) -> Column:
    text, pattern = col("text"), lit(rule.pattern)

    def build_match_structs(values: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(values))
        full_matches = regexp_extract_all(text, pattern, 0)
        lengths = zip_with(
            gaps, full_matches, lambda gap, match: array(length(gap), length(match))
        )
        matches = transform(
            lengths,
            lambda length_pair, index: struct(
                lit(_RULES.index(rule)).alias("rule"),
                index.alias("index"),
                length_pair[0].alias("gap"),
                length_pair[1].alias("length"),
                length(values[index]).alias("value_length"),
            ),
        )
        return when(size(values) > 0, matches).otherwise(array())

    passes_prefilter = reduce(
        or_, (text.contains(hint) for hint in rule.hints), lit(not rule.hints)
    )
    matches = let(regexp_extract_all(text, pattern, 1), build_match_structs)
    return when(passes_prefilter, matches).otherwise(array())


def _lookup_by_rule(values: list) -> Column:
    return lit(values)[col("rule")]


def _parts(scanned: DataFrame) -> DataFrame:
    """Return each candidate's offsets and scope, excluding those contained in a stronger match."""
    matched = scanned.filter("marks IS NOT NULL").dropDuplicates(["key"])
    rule_window = Window.partitionBy("key", "rule").orderBy("index")
    with_offsets = (
        matched.select("key", inline("marks"))
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .filter(
            col("value_length") >= _lookup_by_rule([rule.min_length for rule in _RULES])
        )
        .selectExpr(
            "key",
            "rule",
            "end - length AS start",
            "end - value_length AS value_start",
            "end",
        )
        .withColumn("role", _lookup_by_rule([rule.role for rule in _RULES]))
        .withColumn("weak", col("rule") >= len(STRONG_RULES))
    )
    doc_window = Window.partitionBy("key").orderBy("value_start", "rule")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_offsets.withColumn(
            "scope", count_if(col("role") == _SCOPE_END_RULE.role).over(doc_window)
        )
        .withColumn("covered", F.max(expr("if(weak, 0, end)")).over(preceding_window))
        .filter(col("role") != _SCOPE_END_RULE.role)
        .filter(f"rule < {len(BASE_RULES)} OR end > coalesce(covered, 0)")
        .drop("covered")
    )


def _spans(scanned: DataFrame, reach: int) -> DataFrame:
    """Return (key, spans) for texts with at least one finding.

    The range join uses bins of ``reach`` code points, which bounds the work per part even in a text
    made up entirely of matches. Two parts are complementary if their roles differ, their values
    don't overlap, and at least one is a secret or a strong match.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    parts = _parts(scanned)

    def explode_bins(margin: int) -> DataFrame:
        bins = f"sequence((start - {margin}) div {reach}, (end + {margin}) div {reach})"
        return parts.withColumn("bin", explode(expr(bins)))

    join_condition = expr(
        f"""a.key = b.key AND a.scope = b.scope AND a.bin = b.bin
        AND b.start <= a.end + {reach} AND a.start <= b.end + {reach}
        AND (a.end <= b.value_start OR b.end <= a.value_start)
        AND a.role != b.role AND ('{SECRET}' IN (a.role, b.role) OR NOT (a.weak AND b.weak))"""
    )
    linked = (
        explode_bins(0)
        .alias("a")
        .join(explode_bins(reach).alias("b"), join_condition, "left")
        .groupBy(*(f"a.{name}" for name in parts.columns))
        .agg(F.min("b.start").alias("partner_start"))
        .filter("NOT weak OR partner_start IS NOT NULL")
        .withColumn("kind", _lookup_by_rule([rule.kind for rule in _RULES]))
    )
    span = struct(
        "start", "rule", "end", "kind", "role", "weak", "value_start", "partner_start"
    )
    return linked.groupBy("key").agg(sort_array(collect_list(span)).alias("spans"))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping values in ``text`` with a single placeholder.

    Starts and ends are sorted independently, and text is kept wherever the next start is past an
    end. UTF-32 is fixed-width, so slicing needs no scan and the runtime is linear in text length.
    """
    gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["value_start"]), array(length(text)))
    gaps = zip_with(gap_starts, gap_ends, lambda start, end: array(start, end - start))
    retained_gaps = F.filter(
        gaps, lambda gap, index: (gap[1] > 0) | (index == 0) | (index == size(spans))
    )

    def decode_gap(utf32: Column, gap: Column) -> Column:
        byte_start = (4 * gap[0] + 1).cast("int")
        byte_length = (4 * gap[1]).cast("int")
        return decode(
            concat(lit(_UTF32_BOM), substring(utf32, byte_start, byte_length)), "UTF-32"
        )

    return let(
        encode(text, "UTF-32"),
        lambda utf32: array_join(
            transform(retained_gaps, lambda gap: decode_gap(utf32, gap)), placeholder
        ),
    )
