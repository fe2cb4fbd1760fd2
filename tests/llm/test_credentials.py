"""Test secret scanning and redaction. Every credential in this file is fake."""

import hashlib
import random
import re

from kerbwatch.llm import queries
from kerbwatch.llm.credentials import find_secrets, redact_secrets
from tests.llm.support import sort_rows, make_corpus_df, make_random_text, sample

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp/For+Tests" * 2 + "12345678"
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_strong_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_finds_strong_spans_in_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        ":",
        " = ",
        '"',
        "abc",
        "0123456789abcdef",
        FAKE_ACCESS_KEY,
        "AKIA",
    ]
    fragments += ["😀", "\n\n", " ", "to\N{KELVIN SIGN}en=abcdefg"]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, FAKE_ACCESS_KEY),
        (None, "f" * 24),
        rows[0],
        (0, "e" * 23),
    ]
    rows += [
        (202, "token:token: abcdefg"),
        (203, f"é {FAKE_ACCESS_KEY} " * 20_000),
        (204, "a" * 500_000),
    ]
    actual = [
        (
            row.doc_id,
            [(s.kind, s.start, s.end) for s in row.spans if s.kind in STRONG_PATTERNS],
        )
        for row in find_secrets(make_corpus_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_strong_spans(text)) for doc_id, text in rows
    )


def test_weak_matches_require_nearby_partner_in_same_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=ann": [],
        "pwd=abc": [],
        "user=ann https://db.example.test/": [],
        f"https://example.test/{FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\r\n \r\n{FAKE_SECRET_KEY}": ["access"],
        "[a]\nuser=ann\n[b]\npwd=abc": [],
        "host=db.test:5432\nuser=ann\npwd=abc": ["host", "account", "phrase"],
        "login: ann password=longenough": ["account", "assign"],
        "pwd=abc password=longenough": ["assign"],
        "postgres://ann:p4ss!@db.test/sales": ["url_password", "url"],
    }
    actual = sorted(find_secrets(make_corpus_df(spark, enumerate(cases))).collect())
    assert (
        dict(zip(cases, ([span.kind for span in row.spans] for row in actual))) == cases
    )
    assert [span.partner_start for span in actual[5].spans] == [21, 0]


def test_span_linking_matches_brute_force(spark):
    rng = random.Random(2)
    max_distance = 20
    rows = []
    expected = []
    snippets = {
        "account": "user=ann",
        "phrase": "pwd=abc",
        "host": "host=db.test",
        "access": FAKE_ACCESS_KEY,
    }
    roles = {"account": "who", "access": "who", "phrase": "proof", "host": "where"}
    for doc_id in range(150):
        text, spans = "", []
        for kind in rng.choices(list(snippets), k=12):
            spans.append(
                (kind, len(text), len(text + snippets[kind]), text.count("\n\n"))
            )
            text += snippets[kind] + rng.choice(
                [" " * rng.randint(1, 30)] * 5 + ["\n\n"]
            )
        rows.append((doc_id, text))
        for kind, start, end, scope in spans:
            partner_starts = [
                other_start
                for other_kind, other_start, other_end, other_scope in spans
                if scope == other_scope
                and max(other_start - end, start - other_end) <= max_distance
                if roles[kind] != roles[other_kind]
                and {kind, other_kind} != {"account", "host"}
            ]
            if partner_starts or kind == "access":
                expected.append(
                    (doc_id, kind, start, end, min(partner_starts, default=None))
                )
    spans_df = find_secrets(make_corpus_df(spark, rows), max_distance).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert sort_rows(
        spans_df.select("doc_id", "kind", "start", "end", "partner_start")
    ) == sort_rows(expected)


def test_redacts_only_secret_values(spark):
    clean_text = make_random_text(1, 50)
    cases = {
        clean_text: clean_text,
        None: None,
        "": "",
        FAKE_ACCESS_KEY: "[REDACTED]",
        f'\ufeff😀 token = "{"ab" * 20}"\ufeff é': '\ufeff😀 token = "[REDACTED]"\ufeff é',
        "user=ann pwd=a!c\n\nuser=bob": "user=[REDACTED] pwd=[REDACTED]\n\nuser=bob",
        f"{FAKE_ACCESS_KEY} é " * 5000: "[REDACTED] é " * 5000,
        "password=Tr0ub4dor&3xyz! Next.": "password=[REDACTED] Next.",
        "password=p@ssw0rd-long-one, then": "password=[REDACTED], then",
        'secret: "correct horse, battery" ok': 'secret: "[REDACTED]" ok',
        'token="[REDACTED]"': 'token="[REDACTED]"',
        "user: Ann wrote. The monkey: bananas": "user: Ann wrote. The monkey: bananas",
        "dbUser=ann DB_PWD='a b'": "dbUser=[REDACTED] DB_PWD='[REDACTED]'",
    }
    ids = [1, None, 3, None, 5, 5, *range(7, 14)]
    docs_df = make_corpus_df(spark, [*zip(ids, cases)] * 2)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert sort_rows(redacted_df) == sort_rows(
        make_corpus_df(spark, [*zip(ids, cases.values())] * 2)
    )


def test_handles_empty_corpus(spark):
    assert find_secrets(make_corpus_df(spark, [])).count() == 0


def test_matches_reference_on_sample_corpus(spark, data_dir):
    expected = []
    for doc_id, text in sample(data_dir, "documents", "doc_id", "text"):
        spans = find_strong_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert sort_rows(
        queries.secret_findings(spark, data_dir).drop("spans")
    ) == sort_rows(expected)
