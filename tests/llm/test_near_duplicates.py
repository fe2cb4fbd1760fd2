"""Test near-duplicate groups and connected components against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from kerbwatch.llm import near_duplicates, queries
from kerbwatch.llm.components import connected_components
from kerbwatch.llm.near_duplicates import (
    TensoredMinHash,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tests.llm.support import (
    sort_rows,
    make_corpus_df,
    edited,
    make_random_text,
    sample,
)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    rows, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, (doc_id, text) in enumerate(rows):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(index)
    intersection_sizes = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (rows[a][0], rows[b][0])
        for (a, b), count in intersection_sizes.items()
        if 100 * count
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
    ]
    component_ids = find_connected_components({doc_id for doc_id, _ in rows}, edges)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for (i, _), shingles in zip(rows, shingle_sets)
    ]


def test_tensoring_reduces_minhash_count_to_about_square_root():
    scheme = TensoredMinHash(similarity=0.85)
    assert scheme.collection_size == 18
    assert 2 * (1 - 0.85**4) ** 18 < scheme.miss_probability
    with pytest.raises(ValueError):
        TensoredMinHash(similarity=0)


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    words = [f"w{n}" for n in range(200)]
    long_text = make_random_text(1, 80_000)
    rows = [
        # Sharing 17 of 20 shingles exactly meets the Jaccard threshold; 16 of 19 falls below it.
        (1, " ".join(words[:22])),
        (2, " ".join(words[:19])),
        (3, " ".join(words[30:51])),
        (4, " ".join(words[30:48])),
        *(
            (30 - step, " ".join(words[60 + 3 * step : 120 + 3 * step]))
            for step in range(20)
        ),
        (40, "Two  WORDS"),
        (41, "two\x0bwords\n"),
        (42, "two\N{NO-BREAK SPACE}words"),
        (43, "É"),
        (44, "é"),
        (45, None),
        (46, ""),
        (47, " \t"),
        (48, " \t"),
        (-5, long_text),
        (50, edited(long_text, 1, 50)),
        *[(51, "said twice")] * 2,
        (52, "one text of an id"),
        (52, "two words"),
        *[(None, "two words")] * 2,
        (60, "q" * 100 + "1"),
        (61, "q" * 100 + "2"),
    ]
    groups_df = find_duplicate_groups(
        make_corpus_df(spark, rows), TensoredMinHash(3, 0.85)
    )
    assert sort_rows(groups_df) == sort_rows(brute_force_near_duplicates(rows, 3, 85))


def test_shared_template_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    template = make_random_text(0, 140)
    candidate_group_sizes = []
    original_fn = near_duplicates._outsiders
    rows = [(n, f"{template} {make_random_text(n, 60)}") for n in range(1, 1500)]
    rows += [(-n, edited(text, n, 1)) for n, text in rows[:40]]

    def record_group_sizes(members):
        candidate_group_sizes.extend(
            size for _, size in members.groupBy("crowd").count().collect()
        )
        return original_fn(members)

    monkeypatch.setattr(near_duplicates, "_outsiders", record_group_sizes)
    duplicates_df = find_duplicate_groups(make_corpus_df(spark, rows)).filter(
        "NOT kept"
    )
    assert sort_rows(duplicates_df.select("doc_id", "component_id")) == sort_rows(
        (n, -n) for n in range(1, 41)
    )
    assert sum(size**2 for size in candidate_group_sizes) < len(rows)


@pytest.mark.parametrize("large_crowd", [20, 512])
def test_finds_all_matches_in_candidate_group_near_threshold(
    spark, monkeypatch, large_crowd
):
    monkeypatch.setattr(near_duplicates, "_LARGE_CROWD", large_crowd)
    monkeypatch.setattr(near_duplicates, "_FIRST_QUOTA", 2)
    rng = random.Random(3)
    texts = [make_random_text(2, 150)]
    for seed in range(150):
        texts.append(edited(rng.choice(texts[:12]), seed, rng.randint(1, 7)))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_duplicates(rows, 5, 80)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 120
    assert sort_rows(
        find_duplicate_groups(make_corpus_df(spark, rows), TensoredMinHash(tile_rows=8))
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = make_random_text(4, 300)
    rows = [
        (3, text),
        (2, edited(text, 1, 1)),
        (2, edited(text, 1, 1)),
        (4, None),
        (None, text),
    ]
    docs = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sort_rows(deduplicated_df) == sort_rows(make_corpus_df(spark, rows[2:]))


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (200, 200),
    ]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    actual = dict(connected_components(edges_df, edges_per_task=30).collect())
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = brute_force_near_duplicates(
        sample(data_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert sort_rows(queries.near_duplicate_groups(spark, data_dir)) == sort_rows(
        expected
    )
