"""Scan for credentials and filter out false positives with a random forest. Uses only DataFrame functions.

A high-recall regex extracts *candidates*: long runs of key characters other than plain words, quoted values in
assignments, unquoted values assigned to credential names, passwords in URLs, and runs with a known issuer prefix.
Most are false positives, such as checksums, order numbers, identifiers and placeholders. A random forest trained on
reviewed findings classifies each candidate by its length, character-class transitions, dictionary coverage, file
path and surrounding words.

Null and empty texts have no candidates, and a null path or context is treated as empty. Findings are deduplicated
across rows with the same id, text and path. Training findings without a value or a label are ignored. If the training
set has no false positives, every candidate is reported as a secret; if it has only false positives, none is.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    substring_index,
    when,
    xxhash64,
)

from dwellrank.llm.corpus import row_key, staged, text_or_empty
from dwellrank.llm.forest import Forest

# Java matches an enumerated character class with one lookup, which is many times faster than a union of ranges.
_KEY_CHARACTER = f"[{string.ascii_letters}{string.digits}_+/-]"
_PLAIN_WORD = f"(?:[A-Z]?+[a-z]++|[A-Z]++)(?!{_KEY_CHARACTER})"
_LONG_RUN = f"(?={_KEY_CHARACTER}{{16}})(?!{_PLAIN_WORD}){_KEY_CHARACTER}++={{0,2}}"
_ASSIGNED_VALUE = r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])"""
_CONTEXT_CHARACTERS = 40
_CREDENTIAL_WORDS = (
    "auth|bearer|credential|key|passw|pass(?![a-z])|passphrase|private|pwd|secret|token"
)
# Java requires bounded lookbehinds. Search for a name within the same context window that the classifier uses.
_NEARBY = f"{{0,{_CONTEXT_CHARACTERS}}}"
_CREDENTIAL_NAME = rf"""(?i:{_CREDENTIAL_WORDS})[\w.-]{_NEARBY}["']?"""
_NAMED_SIGN = rf"(?=[=:])(?<=(?<={_CREDENTIAL_NAME})[ \t]{_NEARBY})(?::=|=>|[=:])"
# These cheap checks skip the expensive lookbehind at most positions. URLs are handled by the other patterns.
_VALUE_START = r"""(?<=[=:> \t])(?<![^=:> \t][ \t])(?![\s"'=>]|(?:[\w+]++:)?//)"""
_NAMED_VALUE = rf"""{_VALUE_START}(?<={_NAMED_SIGN}[ \t]{_NEARBY})[^\s"']++"""
_URL_PASSWORD = r"""(?<=:)(?=[^\s"/@]*+@)(?<=://[^\s/:]{0,256}:)[^\s"/]+(?=@)"""
_ISSUER_PREFIXES = "A[KS]IA|AIza|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k_(?:live|test)_|sk-|xox[abeprs]-"
_ISSUED_KEY = f"(?:{_ISSUER_PREFIXES}){_KEY_CHARACTER}++"
# Candidates never start inside a run of key characters, so a single lookbehind rejects most positions.
_CANDIDATE = f"(?<!{_KEY_CHARACTER})(?:{_ASSIGNED_VALUE}|{_URL_PASSWORD}|{_NAMED_VALUE}|{_LONG_RUN}|{_ISSUED_KEY})"
# Matches from the last character of a name to the start of its value.
_ASSIGNMENT = r"""^\w?["']?[ \t]*(:=|=>|[=:])[ \t]*["']?\z"""

# Words that are common in identifiers, paths and placeholders.
DICTIONARY = tuple(
    """abstract access account add admin api app application auth base buffer build cache change check class client
    code config connection content context controller count create data default delete demo dummy element enter error
    event example factory fake field file format get handler here http image index info input insert item key lib list
    load local main manager max message method model module name new node number object output package page password
    path placeholder private process property provider public query read redacted replace request resource response
    result sample secret server service session set size source src state static stream string system table test text
    time token type update user util value version view with write your""".split()
)
# Feature patterns for a candidate's format, surrounding words and file path.
_IDENTIFIER_WORDS = r"checksum|commit|digest|etag|hash|integrity|md5|order|revision|sha\d|uuid|(?<![a-z])id(?![a-z])"
_EXAMPLE_WORDS = "demo|dummy|example|fake|fixture|mock|placeholder|sample|test|tutorial"
_REFERENCE = r"^(\$\{.*\}|\$\(.*\)|\$[A-Z_]+|%[A-Z_]+%|\{\{.*|<.*>)$"
_SETTINGS_PATHS = r"\.(cfg|conf|env|ini|properties|toml|ya?ml)\b|config|credential|deploy|secret|settings"
_GENERATED_PATHS = r"\.(lock|map|sum|svg)\b|-lock\.|\.min\.|node_modules|vendor"


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return candidates as ``(doc_id, path, start, value, before, after)``.

    ``start`` is a zero-based character offset.
    """
    path = col(path_column) if path_column else lit(None)
    texts = docs.select(row_key(), path.cast("string").alias("path"), text_or_empty())
    matches = texts.filter(col("text").rlike(_CANDIDATE)).select(
        "key",
        "path",
        regexp_extract_all("text", lit(_CANDIDATE), 0).alias("values"),
        split("text", _CANDIDATE).alias("gaps"),
    )
    # A long name is itself a candidate, but must still be included in the context preceding its value.
    previous = expr("get(values, place - 1)")
    gap = expr(f"right(gaps[place], {_CONTEXT_CHARACTERS})")
    prefix = when(
        concat(right(previous, lit(1)), gap).rlike(_ASSIGNMENT), concat(previous, gap)
    ).otherwise(gap)
    exploded = matches.selectExpr(
        "*", "posexplode(values) AS (place, value)"
    ).withColumn("lead", prefix)
    candidates = exploded.selectExpr(
        "key",
        "path",
        "place",
        "value",
        "length(gaps[place]) + length(value) AS advance",
        f"right(lead, {_CONTEXT_CHARACTERS}) AS before",
        f"left(gaps[place + 1], {_CONTEXT_CHARACTERS}) AS after",
    )
    start = F.sum("advance").over(
        Window.partitionBy("key", "path").orderBy("place")
    ) - F.length("value")
    return candidates.distinct().select(
        "key.doc_id", "path", start.alias("start"), "value", "before", "after"
    )


def build_finding_features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Build the feature expressions from a finding's ``value``, ``path``, ``before`` and ``after`` columns."""
    value, length = col("value"), F.length("value")
    path, before, after = (
        lower(coalesce(name, lit(""))) for name in ("path", "before", "after")
    )
    line_before = substring_index(before, "\n", -1)
    line_after = substring_index(after, "\n", 1)
    preceding_word = regexp_extract(line_before, r"(\w+)\W*$", 1)
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    return {
        "length": length,
        "transitions": (
            regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
        )
        / length,
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "hexadecimal": match_ratio("[0-9a-fA-F]"),
        "separators": match_ratio("[_/.-]"),
        "dictionary_coverage": match_ratio(f"(?i){dictionary_pattern}"),
        "refers_to_variable": value.rlike(_REFERENCE),
        "settings_path": path.rlike(_SETTINGS_PATHS),
        "generated_path": path.rlike(_GENERATED_PATHS),
        "example_path": path.rlike(_EXAMPLE_WORDS),
        "assigned": line_before.rlike(r"""[=:]\s*["']?$"""),
        "in_url_login": line_before.rlike(r"://[^\s/:]*:$")
        & line_after.startswith("@"),
        "named_as_credential": preceding_word.rlike(_CREDENTIAL_WORDS),
        "credential_nearby": line_before.rlike(_CREDENTIAL_WORDS),
        "named_as_identifier": preceding_word.rlike(_IDENTIFIER_WORDS),
        "example_nearby": concat_ws(" ", line_before, line_after).rlike(_EXAMPLE_WORDS),
    }


@dataclass(frozen=True)
class SecretScanner:
    forest: Forest
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        max_examples: int = 20_000,
        n_trees: int = 32,
        max_depth: int = 8,
    ) -> SecretScanner:
        """Train on at most ``max_examples`` distinct ``(value, path, before, after, is_secret)`` findings."""
        columns = ["value", "path", "before", "after", "is_secret"]
        valid_df = (
            findings.select(columns)
            .filter("value <> '' AND is_secret IS NOT NULL")
            .distinct()
        )
        sample = valid_df.orderBy(xxhash64(*columns)).limit(max_examples)
        examples = staged(
            sample.select(
                _build_feature_vector(dictionary).alias("features"),
                col("is_secret").cast("boolean").alias("label"),
            ),
            secrets=count_if("label"),
            false_alarms=count_if(~col("label")),
        )
        if all(examples.measures.values()):
            forest = Forest.fit(examples.rows, n_trees, max_depth)
        else:
            forest = Forest.constant(0.0 if examples.measures["false_alarms"] else 1.0)
        examples.discard()
        return cls(forest, dictionary)

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the classifier's ``score``, from 0 to 1, and the ``is_secret`` prediction."""
        scored = findings.withColumn(
            "score", self.forest.probability(_build_feature_vector(self.dictionary))
        )
        return scored.withColumn("is_secret", col("score") >= threshold)

    def scan(
        self, docs: DataFrame, path_column: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return every candidate in the documents with its score and prediction."""
        return self.judge(find_candidates(docs, path_column), threshold)


def _build_feature_vector(dictionary: Sequence[str]) -> Column:
    return array(
        [
            feature.cast("double")
            for feature in build_finding_features(dictionary).values()
        ]
    )
