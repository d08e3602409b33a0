"""Tests for near-duplicate connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from dwellrank.llm import tiles
from dwellrank.llm.crowds import PrefixIndex
from dwellrank.llm.minhash import SimilarityConfig
from dwellrank.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from dwellrank.session import inline_rows
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_words,
    expected_passthrough_rows,
    words_of,
)


def brute_force_dedup(rows, threshold_pct):
    sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in (words_of(text) for _, text in rows)
    ]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if (
            labels[i] != labels[j]
            and overlap
            and 100 * overlap >= threshold_pct * len(sets[i] | sets[j])
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_ids = {
        component: min(
            (
                row[0]
                for row, label in zip(rows, labels)
                if label == component and row[0] is not None
            ),
            default=None,
        )
        for component in set(labels)
    }
    return [
        (row[0], len(shingles), min_ids[label], row[0] == min_ids[label])
        for row, shingles, label in zip(rows, sets, labels)
    ]


def replace_random_words(rng, words, n_edits):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_SETS", 40)
    monkeypatch.setattr(tiles, "_MATRIX_CELLS", 4000)
    rng = random.Random(4)
    base = random_words(rng, 150)
    boilerplate = random_words(rng, 60)
    passage = random_words(rng, 400)
    boundary = random_words(rng, 104)
    variant = base[:128] + random_words(rng, 22)
    texts = [
        *(
            replace_random_words(rng, base, rng.choice([1, 2, 2, 3]))
            for _ in range(150)
        ),
        *(replace_random_words(rng, variant, 2) for _ in range(100)),
        *(boilerplate + random_words(rng, rng.randrange(3, 40)) for _ in range(100)),
        *(passage[start : start + 100] for start in range(0, 300, 6)),
        *(
            replace_random_words(rng, words, n)
            for words in (random_words(rng, 120) for _ in range(30))
            for n in (0, 1, 2)
        ),
        # A Jaccard similarity of 85/100 meets the threshold exactly, while 72/85 is just below it.
        *(boundary, boundary[:89], boundary[:76]),
        *(
            [word.upper() for word in base],
            ["É"],
            ["é"],
            LONG_TEXT.split()[:-3] + ["end"],
        ),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *zip(rng.sample(range(5000), len(texts)), map(" ".join, texts)),
    ]
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(85)),
        brute_force_dedup(rows, 85),
    )


def test_drop_near_duplicates_keeps_lowest_id_row_per_component(spark):
    words = random_words(random.Random(5), 60)
    rows = [
        *EDGE_CASE_ROWS,
        (4, " ".join(words)),
        (3, " ".join(words[:-10])),
        (2, " ".join(words[:30])),
    ]
    expected = set(rows) - {(4, " ".join(words)), (None, "one")}
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)),
        expected_passthrough_rows(expected),
    )


def test_near_duplicate_cluster_needs_one_comparison_per_document(spark):
    sets = [(n, [*range(100), *range(1000 + 3 * n, 1003 + 3 * n)]) for n in range(2000)]
    index = PrefixIndex(inline_rows(spark, "node long, shingles array<long>", sets), 85)
    hub_pairs = index.hub_pairs().filter("node <> other").distinct().collect()
    assert_rows_equal(hub_pairs, [(n, 0) for n in range(1, 2000)])
    assert (
        index.families(inline_rows(spark, "node long, parent long", hub_pairs)).count()
        == 0
    )


def find_families_and_links(spark, sets):
    """Return candidate group members and similarity edges, starting with no connected nodes."""
    sets = inline_rows(spark, "node long, shingles array<long>", sets)
    members = PrefixIndex(sets, 85).families(
        inline_rows(spark, "node long, parent long", [])
    )
    return members, tiles.find_similarity_edges(members, sets, 85)


def test_cluster_just_below_threshold_yields_no_edges(spark):
    rng = random.Random(3)
    sets = [
        (n, [*rng.sample(range(146), 136), *range(1000 + 10 * n, 1010 + 10 * n)])
        for n in range(1000)
    ]
    assert find_families_and_links(spark, sets)[1].count() == 0


def test_finds_sparse_edges_among_long_texts_with_few_candidate_groups(spark):
    rng = random.Random(6)
    sets = [
        [*rng.sample(range(2000), 1880), *range(2000 + 120 * n, 2120 + 120 * n)]
        for n in range(400)
    ]
    # Sharing 1,700 of 2,000 shingles meets the threshold exactly, while 1,699 does not.
    members, edges = find_families_and_links(
        spark, list(enumerate([*sets, sets[7][300:], sets[8][301:], sets[9][1:]]))
    )
    assert_rows_equal(edges.distinct(), [(400, 7), (402, 9)])
    assert members.count() < 5 * len(sets)


def test_shuffled_chain_forms_one_connected_component():
    chain = np.random.default_rng(1).permutation(np.arange(1, 500))
    assert tiles._connected_component_roots(501, chain[:-1], chain[1:]).tolist() == [
        0,
        *[1] * 499,
        500,
    ]


def test_half_band_pairs_yield_many_lsh_tables_from_few_hashes():
    config = SimilarityConfig(85)
    assert config.n_halves * config.hashes_per_half == 57
    assert len(list(combinations(range(config.n_halves), 2))) == 171


def test_empty_input_has_no_components(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
