"""Tests for URL filtering with rules stored in a sorted digest index. All hosts are fictitious."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from dwellrank.llm.url_filter import DigestIndex, UrlFilter
from dwellrank.session import inline_rows
from tests.compare import assert_rows_equal

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("test", "/", "allow"),
        ("Shop.TEST", "/es/", "block"),
        ("shop.test", "/en/1", "block"),
        ("shop.test", "/en/1", "allow"),
        ("test", "/es/free/", "allow"),
        ("test", "/es/free/x", "allow"),
        ("é.invalid", None, "block"),
        (None, "/", "block"),
        ("te", "st/", "block"),
        ("a.test", "/", None),
    ]
    cases = [
        (
            "http://WWW.Shop.test/es/a?b#c",
            "www.shop.test",
            "/es/a",
            "shop.test/es/",
            "block",
        ),
        ("http://shop.test/ES/", "shop.test", "/ES/", "test/", "allow"),
        ("http://shop.test/en/12", "shop.test", "/en/12", "shop.test/en/1", "block"),
        (
            "http://shop.test/es/free/",
            "shop.test",
            "/es/free/",
            "shop.test/es/",
            "block",
        ),
        (
            "http://shop.test/es/free/x",
            "shop.test",
            "/es/free/x",
            "test/es/free/x",
            "allow",
        ),
        ("http://myshop.test/es/", "myshop.test", "/es/", "test/", "allow"),
        ("http://a.test?next=http://shop.test/es/", "a.test", "", None, "allow"),
        ("http://shop.test:80/es/", "shop.test:80", "/es/", None, "allow"),
        ("://é.invalid#/x", "é.invalid", "", "é.invalid", "block"),
        ("://É.invalid/", "É.invalid", "/", None, "allow"),
        (
            f"http://{'a.' * 50_000}shop.test/es/\n",
            f"{'a.' * 50_000}shop.test",
            "/es/\n",
            "shop.test/es/",
            "block",
        ),
        ("shop.test/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = inline_rows(spark, PAGES_SCHEMA, [(None, case[0]) for case in cases])
    pages = pages.withColumns(
        {name: lit("theirs") for name in ("host", "path", "verdict", "decision")}
    )
    url_filter = UrlFilter.build(inline_rows(spark, RULES_SCHEMA, rules))
    assert_rows_equal(url_filter.judge(pages), [(None, *case[1:]) for case in cases])
    assert_rows_equal(
        url_filter.allowed(pages),
        [(None, case[0], *["theirs"] * 4) for case in cases if case[-1] == "allow"],
    )


def test_sharded_rule_index_matches_brute_force(spark):
    rng = random.Random(3)

    def random_host_and_path():
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(400)}
    url_parts = [random_host_and_path() for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, "block"),
            )
        )

    rules_df = inline_rows(
        spark, RULES_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    url_filter = UrlFilter.build(rules_df, default="block", file_bytes=8000)
    assert len(url_filter.files) > 1
    pages = inline_rows(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    assert_rows_equal(url_filter.judge(pages), expected)


def write_digest_array(entries, folder, n_files):
    index_dir = folder / "index"
    return DigestIndex(
        [
            (index_dir / name).path
            for name in DigestIndex.write(entries, index_dir, n_files)
        ]
    )


def test_digest_collisions_are_resolved_by_key(spark, folder):
    wanted_digest, absent_digest = spark.sql(
        "SELECT xxhash64('wanted'), xxhash64('absent')"
    ).first()
    rows = [
        (wanted_digest, "other", 1),
        (wanted_digest, "wanted", 2),
        (absent_digest, "third", 3),
    ]
    index = write_digest_array(
        inline_rows(spark, "digest long, key string, value int", rows),
        folder,
        n_files=5,
    )
    assert list(index.find(["absent", "wanted"], "value")) == [(1, 2)]


def test_large_index_is_memory_mapped(spark, folder):
    entries = spark.range(300_000).selectExpr(
        "xxhash64(id || '.test') AS digest", "id || '.test' AS key", "id"
    )
    bytes_before = pa.total_allocated_bytes()
    index = write_digest_array(entries, folder, n_files=3)
    assert pa.total_allocated_bytes() <= bytes_before
    lookup_ids = range(0, 400_000, 1000)
    assert dict(index.find([f"{n}.test" for n in lookup_ids], "id")) == dict(
        enumerate(lookup_ids[:300])
    )


def test_handles_empty_rules_and_pages(spark):
    url_filter = UrlFilter.build(inline_rows(spark, RULES_SCHEMA, []))
    assert_rows_equal(
        url_filter.judge(inline_rows(spark, PAGES_SCHEMA, [(1, "a://b/c")])),
        [(1, "b", "/c", None, "allow")],
    )
    assert_rows_equal(url_filter.judge(inline_rows(spark, PAGES_SCHEMA, [])), [])
