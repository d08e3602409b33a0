"""Detect benchmark contamination in documents with a prefix-filtered set join. Uses only DataFrame functions.

Words are runs of anything but ASCII punctuation, control characters and spaces, with A-Z lowercased. A *window* is
``window_words`` consecutive words of a benchmark item, or all of a shorter item, represented as a set of positional
word shingles. A document span of the same length *contains* the window if at least ``containment`` percent of those
shingles match at the same positions; 100 requires identical words.

1. Shingles are ordered by corpus frequency, rarest first.
2. If a window allows m mismatched shingles, any match has one of its m + 1 rarest. Only that *prefix* is joined with
   the documents, so a phrase shared by a third of the corpus yields no candidates unless a window has nothing rarer.
3. A shingle's position determines the window's start offset, and the window must lie within the document.
4. The remaining candidates are verified on the actual words, so hash collisions cannot cause false positives.

The corpus is never shuffled: the scan emits only the few words around a prefix shingle. Null texts have no words,
and items without words are ignored. Items may be duplicated or share an id. An item with a null id still flags words
but is not listed in ``item_ids``.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    array_sort,
    asc_nulls_first,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    split,
    translate,
    when,
)

from dwellrank.llm.corpus import drop_by_keys, row_key, staged, text_or_empty
from dwellrank.operators.skew import lookup_join

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. ``shingles_per_scan`` caps the hashes broadcast at once; larger benchmarks need extra scans."""

    window_words: int = 10
    shingle_words: int = 3
    containment: int = 100
    shingles_per_scan: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words, self.shingles_per_scan) < 1
            or not 0 < self.containment <= 100
        ):
            raise ValueError(
                "sizes must be positive and containment a percentage above 0"
            )

    def needed(self) -> Column:
        """Return the minimum number of a window's shingles required for a match."""
        return expr(f"((size(words) - width + 1) * {self.containment} + 99) div 100")


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return distinct ``(doc_id, item_id, start, length)`` window matches, measured in words with a 0-based start."""
    windows = _build_benchmark_windows(benchmark, config)
    item_matches = lookup_join(
        _match_windows(docs, windows, config),
        windows.select("window", "item_id"),
        "window",
    )
    return item_matches.select("key.doc_id", "item_id", "start", "length").distinct()


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)``. ``n_hit`` counts words covered by any match."""
    windows = _build_benchmark_windows(benchmark, config)
    matches = staged(_match_windows(docs, windows, config)).rows
    matched_words = matches.selectExpr(
        "key", "explode(sequence(start, start + length - 1)) AS word"
    )
    matched_items = lookup_join(
        matches.select("key", "window").distinct(),
        windows.select("window", "item_id"),
        "window",
    )
    hits = matched_words.unionByName(
        matched_items.drop("window"), allowMissingColumns=True
    ).distinct()
    hits_per_doc = hits.groupBy("key").agg(
        count("word").alias("n_hit"),
        array_sort(collect_list("item_id")).alias("item_ids"),
    )
    word_counts = docs.select(
        row_key(), size(_split_words()).cast("long").alias("n_words")
    )
    return lookup_join(word_counts, hits_per_doc, "key", "left").selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that match no benchmark window."""
    return drop_by_keys(
        docs, _match_windows(docs, _build_benchmark_windows(benchmark, config), config)
    )


def _split_words() -> Column:
    """Tokenize ``text`` with ``translate`` and a split on spaces, which is much faster than a regular expression."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = translate(
        text_or_empty(), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return array_remove(split(normalized, " "), "").alias("words")


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return distinct ``(item_id, words, window, width)``: ``window`` is a digest and ``width`` is words per shingle."""
    window_size = config.window_words
    items = benchmark.select("item_id", _split_words()).filter("size(words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1))) AS start",
    )
    windows = starts.selectExpr(
        "item_id", f"slice(words, start, {window_size}) AS words"
    ).distinct()
    digest = "unhex(sha2(array_join(words, ' '), 256))"
    width = f"least(size(words), {config.shingle_words})"
    return staged(
        windows.selectExpr("*", f"{digest} AS window", f"{width} AS width")
    ).rows


def _match_windows(
    docs: DataFrame, windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``(key, window, start, length)`` for every match, with one row per matching prefix shingle."""
    shingles = staged(
        _explode_shingles(windows.drop("item_id").distinct(), config),
        widths=collect_set("width"),
    )
    widths = sorted(shingles.measures["widths"]) or [config.shingle_words]
    corpus = docs.select(row_key(), _split_words()).withColumn(
        "width", explode(lit(widths))
    )
    corpus = _explode_shingles(corpus, config)

    frequencies = (
        _filter_shingles(corpus, shingles.rows, config).groupBy("shingle").count()
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "place"
    )
    ranked = lookup_join(shingles.rows, frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    max_mismatches = size("words") - col("width") + 1 - config.needed()
    # Drop prefix shingles that are absent from the corpus, since they cannot produce a match.
    prefixes = staged(
        ranked.filter((col("rank") <= max_mismatches + 1) & isnotnull("count")).drop(
            "rank", "count"
        )
    ).rows

    context_radius = config.window_words
    prefix_hits = _filter_shingles(corpus, prefixes, config).selectExpr(
        "key",
        "shingle",
        "place AS seen_at",
        "size(words) AS n_words",
        f"greatest(place - {context_radius}, 0) AS nearby_start",
        f"slice(words, greatest(place - {context_radius}, 0) + 1, {2 * context_radius}) AS nearby",
    )
    candidates = lookup_join(prefix_hits, prefixes, "shingle").withColumns(
        {"start": col("seen_at") - col("place"), "length": size("words")}
    )
    in_bounds = expr("start >= 0 AND start + length <= n_words")
    n_matching = expr(
        """size(filter(sequence(1, length - width + 1),
                       i -> slice(words, i, width) = slice(nearby, start - nearby_start + i, width)))"""
    )
    return candidates.filter(when(in_bounds, n_matching >= config.needed())).select(
        "key", "window", "start", "length"
    )


def _explode_shingles(sequences: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode ``words`` into one row per hashed ``shingle`` of ``width`` words, with its start offset in ``place``."""
    hash_args = ", ".join(
        f"if(width > {offset}, get(words, place + {offset}), NULL)"
        for offset in range(config.shingle_words)
    )
    starts = sequences.selectExpr(
        "*",
        "posexplode(array_repeat(true, size(words) - width + 1)) AS (place, filler)",
    )
    return starts.drop("filler").withColumn("shingle", expr(f"xxhash64({hash_args})"))


def _filter_shingles(
    corpus: DataFrame, target_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Filter the corpus to ``target_shingles`` during the scan, using broadcast semi-joins on bounded hash batches."""
    hashes = staged(target_shingles.select("shingle").distinct(), size=count("*"))
    n_scans = max(1, math.ceil(hashes.measures["size"] / config.shingles_per_scan))
    batches = (
        hashes.rows.filter(pmod("shingle", lit(n_scans)) == scan)
        for scan in range(n_scans)
    )
    return reduce(
        DataFrame.unionByName,
        (corpus.join(broadcast(batch), "shingle", "left_semi") for batch in batches),
    )
