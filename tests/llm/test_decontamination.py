"""Test containment search against a brute-force comparison of all item-document pairs."""

import re
from functools import cache
from itertools import product

import pytest

from kerbwatch.llm import arrays, containment, decontamination, leak_join, queries
from kerbwatch.llm.decontamination import Containment, drop_leaks, find_leaks
from kerbwatch.llm.rows import row_key
from tests.llm.support import (
    sort_rows,
    make_corpus_df,
    edited,
    make_random_text,
    sample,
    make_chinese_text,
)

JOIN_CONTAINMENT = Containment(block_bytes=1 << 18)


@cache
def words_of(text: str | None) -> list[str]:
    normalized = re.sub("[，。]", " ", text or "").lower()
    return re.findall(
        r"[\u3400-\u9fff]|[a-z0-9\x80-\u33ff\ua000-\U0010ffff]+", normalized
    )


@cache
def shingles(text: str | None, width: int) -> set:
    words = words_of(text)
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_contamination(docs, items) -> list[tuple]:
    leaks = []
    for (doc_id, text), (item_id, item_text) in product(docs, items):
        if width := min(len(words_of(item_text)), 5):
            item_shingles = shingles(item_text, width)
            if 5 * (overlap := len(item_shingles & shingles(text, width))) >= 4 * len(
                item_shingles
            ):
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )
    return leaks


@pytest.fixture(scope="module")
def planted():
    items = [
        (n, make_random_text(n, num_words))
        for n, num_words in enumerate([5, 6, 9, 14, 24, 40, 70, 300])
    ]
    docs = [
        (n, f"{make_random_text(100 + n, 300)} {text} {make_random_text(200 + n, 50)}")
        for n, text in items
    ]
    threshold_words = items[3][1].split()
    split_words = items[6][1].split()
    docs += [
        (10, " ".join(threshold_words[:12])),
        (11, " ".join(threshold_words[:11])),
        (
            12,
            " ".join(
                [*split_words[:35], make_random_text(1, 100_000), *split_words[35:]]
            ),
        ),
        (
            13,
            f"{make_random_text(2, 99)} «» {items[4][1].upper().replace(' ', ',  ')}!",
        ),
        (14, edited(items[7][1], 1, 8)),
        (15, edited(items[7][1], 1, 30)),
        (16, None),
        (17, ""),
        (18, "It has only four words."),
        (
            19,
            f"{make_chinese_text(1, 500)}{make_chinese_text(2, 9)}。{make_chinese_text(3, 9)}{make_chinese_text(4, 99)}",
        ),
        (None, items[5][1]),
        (None, make_random_text(3000, 40)),
        docs[0],
    ]
    items += [
        (20, None),
        (21, "?"),
        (22, "has only four words"),
        (23, "Four"),
        (24, "only words"),
    ]
    items += [
        (25, f"{make_chinese_text(2, 9)}，{make_chinese_text(3, 9)}"),
        (26, make_chinese_text(5, 20)),
    ]
    return docs, [*items, (None, items[1][1]), items[2]]


@pytest.mark.parametrize("block_bytes", [8, 5000, 1 << 20])
def test_matches_brute_force_on_injected_leaks_and_edge_cases(
    spark, planted, block_bytes
):
    docs, items = planted
    expected = brute_force_contamination(docs, items)
    assert {row[0] for row in expected} & set(range(10, 20)) == {10, 12, 13, 14, 18, 19}
    rule = Containment(block_bytes=block_bytes)
    assert sort_rows(
        find_leaks(
            make_corpus_df(spark, docs), make_corpus_df(spark, items, "item_id"), rule
        )
    ) == sort_rows(expected)


@pytest.fixture(scope="module")
def stemmed():
    """Return items with a shared prefix, and an uncontaminated text containing that prefix."""
    prefix = "which of the following statements is true about the"
    items = [
        (n, f"{prefix} topic{n} {make_random_text(n, 3 + n % 20)}") for n in range(2000)
    ]
    return (
        items,
        f"{make_random_text(5000, 300)} {prefix} weather {make_random_text(5001, 300)}",
    )


@pytest.mark.parametrize("rule", [Containment(), JOIN_CONTAINMENT])
def test_shared_prefix_causes_no_false_candidates_or_missed_leaks(spark, stemmed, rule):
    items, clean_text = stemmed
    index = decontamination._Index(
        [(n, text.encode()) for n, text in items], 5, Containment()
    )
    hashed_shingles = containment.hash_text_shingles(
        *arrays.word_hashes([clean_text.encode()]), 5
    )
    assert not index.candidates(*hashed_shingles)

    docs = [
        (n, f"{clean_text} {text.rsplit(' ', n % 7)[0]}") for n, text in items[:140]
    ]
    expected = brute_force_contamination(docs, items)
    assert 50 < len(expected) < 120
    leaks_df = find_leaks(
        make_corpus_df(spark, docs), make_corpus_df(spark, items, "item_id"), rule
    )
    assert sort_rows(leaks_df) == sort_rows(expected)


def test_clean_documents_produce_few_join_probes(spark, stemmed):
    items, clean_text = stemmed
    items_df = make_corpus_df(spark, items, "item_id").selectExpr(
        "item_id", "binary(text)"
    )
    shingled_df = leak_join._shingle_items(items_df, JOIN_CONTAINMENT).selectExpr(
        "*", "item_id AS item"
    )
    docs_df = make_corpus_df(
        spark,
        [(n, f"{clean_text} {make_random_text(9000 + n, 400)}") for n in range(20)],
    )
    keyed_df = docs_df.select(row_key().alias("key"), docs_df.text.cast("binary"))
    assert (
        leak_join._build_probes(
            keyed_df,
            leak_join._sketch_items(shingled_df, JOIN_CONTAINMENT),
            JOIN_CONTAINMENT,
        ).count()
        < 100
    )


def test_document_containing_entire_benchmark_is_verified_in_batches(spark, stemmed):
    items = stemmed[0][: 3 * leak_join.ITEMS_PER_BUNDLE]
    docs = [(1, " ".join(text for _, text in items))] * 2
    leaks_df = find_leaks(
        make_corpus_df(spark, docs),
        make_corpus_df(spark, items, "item_id"),
        JOIN_CONTAINMENT,
    )
    assert sort_rows(leaks_df) == sort_rows(
        brute_force_contamination(docs, items)
    ) and leaks_df.count() == 2 * len(items)


def test_drop_leaks_preserves_clean_rows_and_columns(spark, planted):
    docs, items = planted
    clean_docs = [row for row in docs if not brute_force_contamination([row], items)]
    assert sort_rows(
        drop_leaks(make_corpus_df(spark, docs), make_corpus_df(spark, items, "item_id"))
    ) == sort_rows(make_corpus_df(spark, clean_docs))


def test_handles_empty_inputs(spark, planted):
    docs_df = make_corpus_df(spark, planted[0])
    items_df = make_corpus_df(spark, planted[1], "item_id")
    assert (
        find_leaks(docs_df.limit(0), items_df).count()
        == find_leaks(docs_df, items_df.limit(0)).count()
        == 0
    )
    assert find_leaks(docs_df.filter("doc_id = 16"), items_df).count() == 0
    zero_budget_rule = Containment(block_bytes=0)
    assert find_leaks(
        docs_df.filter("doc_id = 16"), items_df, zero_budget_rule
    ).isEmpty()
    assert find_leaks(
        docs_df, items_df.filter("item_id = 21"), zero_budget_rule
    ).isEmpty()


def test_matches_reference_on_sample_corpus(spark, data_dir):
    docs = sample(data_dir, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        docs, sample(data_dir, "benchmark", "item_id", "text")
    )
    assert expected and sort_rows(
        queries.benchmark_leaks(spark, data_dir)
    ) == sort_rows(expected)
