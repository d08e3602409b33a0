"""Tests for the suffix-tree language model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from dwellrank.llm.arrays import hash_pairs
from dwellrank.llm.blocks import entries
from dwellrank.llm.branches import BranchRouter
from dwellrank.llm.contexts import Contexts, Tokens
from dwellrank.llm.suffix_tree import TreeSettings, fit_suffix_tree
from dwellrank.llm.tree_scoring import score_documents
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, words_of

SETTINGS = TreeSettings(
    max_depth=3, min_share=4e-4, min_count=5, tokens_per_shard=10_000
)
MARK = ""


class ReferenceTree:
    def __init__(self, texts):
        self.following = defaultdict(Counter)
        for context, token in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.following[context[start:]][token] += 1
        self.sizes = {
            context: counts.total() for context, counts in self.following.items()
        }
        min_count = SETTINGS.min_count
        self.sizes[()] += 0.1 * (len(self.following[()]) + 1)
        diverging = [
            c
            for c, n in self.sizes.items()
            if c and n >= min_count and self.gain(c) >= SETTINGS.min_divergence
        ]
        self.states = {
            context[start:]
            for context in diverging
            for start in range(len(context) + 1)
        } | {()}

    @staticmethod
    def events(text):
        tokens = [MARK, *words_of(text), MARK]
        return [
            (tuple(tokens[max(0, i - SETTINGS.max_depth) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def seen(self, context, token, n_held_out=0):
        adjustment = -SETTINGS.discount if context else 0.1
        return (self.following[context][token] - n_held_out + adjustment) / (
            self.sizes[context] - n_held_out
        )

    def backoff(self, context):
        mass, parent_mass = (
            sum(self.seen(c, token) for token in self.following[context])
            for c in (context, context[1:])
        )
        return (1 - mass) / (1 - parent_mass)

    def gain(self, context):
        backoff = self.backoff(context)
        log_ratios = [
            n
            * math.log(
                self.seen(context, token, 1) / self.seen(context[1:], token, 1)
                if n > 1
                else backoff
            )
            for token, n in self.following[context].items()
        ]
        return sum(log_ratios) / self.sizes[context]

    def probability(self, context, token):
        if context not in self.states:
            return self.probability(context[1:], token)
        if not context or token in self.following[context]:
            return self.seen(context, token)
        return self.backoff(context) * self.probability(context[1:], token)

    def scores(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(token in self.following[()] for _, token in events),
            sum(math.log10(self.seen((), token)) for _, token in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def generate_patterned_text(rng):
    """Generate text where "the" is about a quarter of all words and the word after it depends on the word before."""
    phrases = ["open the door", "feed the cat", "Feed THE dog", "the the"]
    return " ".join(f"{rng.choice(phrases)} {word}" for word in random_words(rng, 25))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(15)
    return [*EDGE_CASE_ROWS, *((n, generate_patterned_text(rng)) for n in range(400))]


@pytest.fixture(scope="module")
def tree(spark, training):
    return fit_suffix_tree(documents(spark, training), SETTINGS)


def test_scores_match_reference_tree(spark, training, tree):
    reference = ReferenceTree(text for _, text in training)
    rng = random.Random(16)
    assert {("open", "the"), ("feed", "the")} <= reference.states and (
        "the",
        "door",
    ) not in reference.states
    rows = [
        *EDGE_CASE_ROWS,
        (1000, "open the unheard-of door"),
        *((n, generate_patterned_text(rng)) for n in range(1001, 1020)),
    ]
    scores = score_documents(documents(spark, rows), tree).collect()
    assert_rows_equal(
        scores, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )
    assert all(
        row.score > row.base_score + 20
        for row in scores
        if 1000 < (row.doc_id or 0) < 1020
    )


@pytest.mark.parametrize("min_share", [0.01, 1.0])
def test_learns_rare_phrase_regardless_of_min_share(spark, training, min_share):
    phrase = "seven lanterns guard the quiet harbor"
    rows = [
        *training,
        *[(2000, phrase)] * SETTINGS.min_count,
        *[(2001, "just too seldom")] * (SETTINGS.min_count - 1),
    ]
    reference = ReferenceTree(text for _, text in rows)
    assert {("lanterns",), ("guard", "the")} <= reference.states and (
        "too",
    ) not in reference.states
    tree = fit_suffix_tree(
        documents(spark, rows), replace(SETTINGS, min_share=min_share)
    )
    eval_rows = [
        *rows[-40:],
        (3000, "seven lanterns guard the door"),
        (3001, "the quiet unheard-of harbor"),
        (3002, ""),
    ]
    assert_rows_equal(
        score_documents(documents(spark, eval_rows), tree),
        [(n, *reference.scores(text)) for n, text in eval_rows],
    )


@pytest.mark.parametrize(
    ("n_frequent", "n_words", "most_bytes"), [(1000, 1000, 17), (70_000, 80_000, 23)]
)
def test_path_encoding_is_lossless_and_uses_two_bytes_for_frequent_words(
    n_frequent, n_words, most_bytes
):
    tokens = Tokens(pa.array([" ".join(f"w{n}" for n in range(n_words))]))
    words = np.append(0, tokens.words[:n_frequent])
    parents = np.zeros_like(words)
    router = BranchRouter(
        Contexts(
            hash_pairs(parents, words), parents, np.sign(np.arange(len(words))), words
        ),
        4,
        n_shards=1,
    )
    blocks = pa.record_batch(router.paths(tokens))
    stems, paths = router.unpack(blocks)
    assert len(paths) == n_words + 1 and blocks.nbytes <= most_bytes * len(paths)
    padded = [0, 0, 0, tokens.words[-1], *tokens.words]
    for i, (stem, path) in enumerate(zip(stems, paths.tolist())):
        word, *history = reversed(padded[i : i + 5])
        assert path == ([word, *history[1:], 0] if stem else [word, *history])


def test_words_with_equal_counts_store_equal_scores_across_contexts(spark):
    rows = [
        (n, f"first{n} {word}{n}")
        for n in range(30)
        for word in ["seldom"] * 2 + ["often"] * (10 + n)
    ]
    tree = fit_suffix_tree(
        documents(spark, rows), replace(SETTINGS, min_share=1.0, max_depth=1)
    )
    factors = tree.branches.factors.toArrow()
    is_rare = np.isin(
        entries(factors, "word"),
        Tokens(pa.array([f"seldom{n}" for n in range(30)])).words[::2],
    )
    assert is_rare.sum() >= 30 and len(set(entries(factors, "score")[is_rare])) == 1


def test_probabilities_sum_to_one_in_every_state(training):
    reference = ReferenceTree(text for _, text in training[-40:])
    tokens = [*reference.following[()], "unheard-of"]
    for state in reference.states:
        assert sum(
            reference.probability(state, token) for token in tokens
        ) == pytest.approx(1)


def test_handles_empty_training_and_scoring_input(spark, tree, no_docs):
    assert_rows_equal(
        score_documents(documents(spark, [(1, "a b")]), fit_suffix_tree(no_docs)),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert score_documents(no_docs, tree).collect() == []
