"""Secret detection using regular expressions for known credential formats and randomness tests for the rest.

The scan is a single projection with no shuffle, and each document's result depends only on its own text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import bind_once, prefix_sums
from tillhouse.functions.columns import struct_of
from tillhouse.llm.documents import text_or_empty, unpack_row, pack_row
from tillhouse.llm.expressions import with_computed_columns
from tillhouse.llm.randomness import local_false_discovery_rate


class SecretRule(NamedTuple):
    """A regex rule for one kind of secret.

    ``group`` is the capture group holding the secret and must end the pattern. Matches whose secret is shorter than
    ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

# Words and numbers, with or without separators, are far too common in text to be tested as secrets.
_WORDS_OR_NUMBERS_PATTERN = r"\A(?:[A-Z]?[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+)\z"


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    false_discovery_rate: float = 0.1,
    min_random_length: int = 16,
) -> DataFrame:
    """Add a ``secrets`` array of spans, each with a ``kind`` and a zero-based code point range ``[start, end)``.

    Each rule yields its leftmost non-overlapping matches. A span covers the whole match, such as an assignment
    including its name, and the secret itself runs from ``value_start`` to ``end``. Tokens that pass the randomness
    tests get spans of kind 'random': within a document, they are accepted in descending order of confidence while the
    expected proportion of false positives stays within ``false_discovery_rate``, with ties going to the earlier token.
    Spans of different kinds may overlap. They are sorted by start, then by rule order, with 'random' last.

    Null or empty text has no spans, and long texts are scanned in full. Rows are scanned independently, including
    duplicates, and only ``text`` is inspected. Empty input returns an empty DataFrame.
    """
    text = F.col("text")
    token_pattern = (
        rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{max(min_random_length, 2)},}}"
    )
    spans_per_rule = [_find_match_spans(text, rule) for rule in rules]
    spans_per_rule.append(
        _filter_by_fdr(
            _find_match_spans(text, SecretRule(RANDOM_KIND, token_pattern)),
            false_discovery_rate,
        )
    )

    def add_sort_keys(rule_index: int, spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: struct_of(start=span.start, rule=F.lit(rule_index), span=span),
        )

    sorted_entries = F.sort_array(
        F.concat(*(add_sort_keys(i, spans) for i, spans in enumerate(spans_per_rule)))
    )
    secrets = F.transform(sorted_entries, lambda entry: entry.span.dropFields("value"))
    return unpack_row(
        with_computed_columns(
            docs.select(pack_row(), text_or_empty()), secrets=secrets
        ),
        "secrets",
    )


def _find_match_spans(text: Column, rule: SecretRule) -> Column:
    """Return each match's span and secret ``value``. Offsets are prefix sums of the match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        start = end - F.length(match)
        value_start = end - F.length(value)
        return struct_of(
            kind=F.lit(rule.kind),
            start=start,
            end=end,
            value_start=value_start,
            value=value,
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0,
            F.slice(F.split(text, rule.pattern), 1, F.size(matches)),
        ).otherwise(matches)
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.zip_with(matches, ends, build_span)

    spans = bind_once(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches
    )
    return F.filter(spans, lambda span: span.end - span.value_start >= rule.min_length)


def _filter_by_fdr(tokens: Column, max_fdr: float) -> Column:
    """Filter likely random tokens using the Sun and Cai (2007) step-up procedure on local false discovery rates."""
    scored_tokens = F.transform(
        F.filter(tokens, lambda token: ~token.value.rlike(_WORDS_OR_NUMBERS_PATTERN)),
        lambda token: struct_of(
            chance=local_false_discovery_rate(token.value), token=token
        ),
    )

    def apply_step_up(ranked_tokens: Column) -> Column:
        return bind_once(
            prefix_sums(ranked_tokens.chance),
            lambda expected_false_positives: F.filter(
                ranked_tokens,
                lambda _, i: expected_false_positives[i] <= max_fdr * (i + 1),
            ),
        )

    return bind_once(
        F.sort_array(F.filter(scored_tokens, lambda token: token.chance < 0.5)),
        apply_step_up,
    ).token
