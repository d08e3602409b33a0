"""Tests for benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import random

from dwellrank.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_contaminated_spans,
)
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

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_occurrences(text, items, window_size=10, containment=100):
    words, spans = words_of(text, WORD_PATTERN), set()
    for item_id, item_text in items:
        item = words_of(item_text, WORD_PATTERN)
        for window in (
            item[i : i + window_size]
            for i in range(max(len(item) - window_size + 1, bool(item)))
        ):
            shingle_size = min(3, len(window))
            offsets = range(len(window) - shingle_size + 1)
            for start in (
                range(len(words) - len(window) + 1) if {*window} & {*words} else ()
            ):
                n_matches = sum(
                    window[i : i + shingle_size]
                    == words[start + i : start + i + shingle_size]
                    for i in offsets
                )
                if 100 * n_matches >= containment * len(offsets):
                    spans.add((item_id, start, len(window)))
    return spans


def test_report_and_filter_handle_contaminated_and_edge_case_rows(spark):
    rng = random.Random(6)
    long = random_words(rng, 30)
    short = random_words(rng, 10)
    items = [
        *((item_id, " ".join(long)) for item_id in (10, 10, 9)),
        (9, " ".join(short)),
        (2, "ONE"),
        (3, "three, times"),
        (4, "la " * 12),
        (None, "without an id"),
        (5, " ".join(LONG_TEXT.split()[-10:])),
        (6, "é e\u0301 İ"),
        (7, "é é"),
        (8, "?!"),
        (8, None),
    ]
    cases = [
        long[5:15],
        long[5:14],
        long[:12] + ["gap"] + long[12:] + short,
        ["la"] * 9,
        ["la"] * 25,
        short[::-1],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(map(" ".join, cases)),
        (50, "So: " + "_\n".join(long).upper()),
    ]
    expected = []
    for doc_id, text in rows:
        spans = find_occurrences(text, items)
        positions = {
            start + offset for _, start, length in spans for offset in range(length)
        }
        item_ids = sorted({item_id for item_id, *_ in spans} - {None})
        expected.append(
            (
                doc_id,
                len(words_of(text, WORD_PATTERN)),
                len(positions),
                item_ids,
                bool(positions),
            )
        )

    docs = documents(spark, rows)
    benchmark = inline_rows(spark, ITEMS_SCHEMA, items)
    assert_rows_equal(contamination_report(docs, benchmark), expected)
    assert_rows_equal(
        drop_contaminated(docs, benchmark),
        expected_passthrough_rows(
            row for row, report in zip(rows, expected) if not report[-1]
        ),
    )


def test_partial_containment_finds_all_spans_across_multiple_scans(spark):
    rng = random.Random(7)
    texts = [(n, " ".join(rng.choices("abc", k=rng.randrange(25)))) for n in range(72)]
    rows, items = texts[:60], texts[60:]
    config = MatchConfig(window_words=8, containment=50, shingles_per_scan=12)
    expected = [
        (doc_id, *span)
        for doc_id, text in rows
        for span in find_occurrences(text, items, 8, 50)
    ]
    assert_rows_equal(
        find_contaminated_spans(
            documents(spark, rows), inline_rows(spark, ITEMS_SCHEMA, items), config
        ),
        expected,
    )


def test_report_handles_empty_corpus_and_empty_benchmark(spark, no_docs):
    assert (
        contamination_report(
            no_docs, inline_rows(spark, ITEMS_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
    report = contamination_report(
        documents(spark, [(1, "a b")]), inline_rows(spark, ITEMS_SCHEMA, [])
    )
    assert_rows_equal(report, [(1, 2, 0, [], False)])
