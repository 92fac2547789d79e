"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import math
import random
import re
from collections import Counter
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_columns_preserved,
    assert_native_plan,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tillhouse.llm.randomness import (
    ENCODINGS,
    RANDOMNESS_TESTS,
    run_randomness_tests,
    detect_encoding,
    local_false_discovery_rate,
)
from tillhouse.llm.secret_scan import scan_secrets

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
NON_RANDOM_TOKENS = """
getUserAccountBalanceFromServer /usr/local/lib/python3/site-packages Donaudampfschifffahrtsgesellschaft
abcdefghijklmnop12345678 0123456789abcdef0123 a1a1a1a1a1a1a1a1a1a1a1 report_2024_final_version_3 4041894974608795123
AbstractSingletonProxyFactoryBean MAX_RETRY_COUNT_FOR_HTTP2 2024-01-05T10-00-00Z-backup aaaaaaaaaaaaaaaaaaa1
""".split()


def find_expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{encoding}{length}")
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def test_rule_based_spans_match_python_regex(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apiKey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
        "abc",
        "AKIA",
    ]
    fragments += ["EXAMPLE0", "0123456789ab", "token=", "passwd: ", "x.y-z"]
    rng = random.Random(4)
    rows = [(n, "".join(rng.choices(fragments, k=150))) for n in range(300)]
    rows += [
        (300, "token:token:abcdefg"),
        (301, "f" * 24),
        (302, "secret=AKIA" + "0" * 24),
    ]
    rows.append((303, "token=abcdef " * 5000))
    scanned_df = scan_secrets(
        documents(spark, rows + make_edge_case_rows(), clashing=True)
    )
    actual = scanned_df.collect()
    assert_native_plan(scanned_df)
    assert_columns_preserved(actual)
    assert "Exchange" not in get_physical_plan(scanned_df) and len(actual) == len(
        rows + make_edge_case_rows()
    )
    for row in actual:
        assert [
            span[:3] for span in row.secrets if span.kind != "random"
        ] == find_expected_spans(row.text)


def test_span_covers_full_match_and_reports_value_offset(spark):
    text = f"😀 API_KEY = 'made-up' token=short {'ab' * 12}"
    spans = scan_secrets(documents(spark, [(1, text)])).first().secrets
    assert [
        (span.kind, text[span.start : span.end], text[span.value_start : span.end])
        for span in spans
    ] == [
        ("assign", "API_KEY = 'made-up", "made-up"),
        ("hex", "ab" * 12, "ab" * 12),
    ]


def test_randomness_p_values_match_python_reference(spark):
    token = random_tokens("hex", 64, 1)[0]
    centered_values = [int(symbol, 16) - 7.5 for symbol in token]
    lag_products = [
        prev * curr for prev, curr in zip(centered_values, centered_values[1:])
    ]
    half_chi_square = (
        sum((token.count(symbol) - 4) ** 2 / 4 for symbol in ENCODINGS["hex"]) / 2
    )
    series = sum(
        half_chi_square ** (k - 0.5) / math.gamma(k + 0.5) for k in range(1, 8)
    )
    z_scores = {
        "classes": (sum(map(str.isdigit, token)) - 40) / math.sqrt(15),
        "runs": (2 * sum(product < 0 for product in lag_products) - 63) / math.sqrt(63),
        "serial": sum(lag_products) / (255 / 12 * math.sqrt(63)),
    }
    expected = {
        name: 2 * NormalDist().cdf(-abs(z_score)) for name, z_score in z_scores.items()
    }
    expected["symbols"] = (
        math.erfc(math.sqrt(half_chi_square)) + math.exp(-half_chi_square) * series
    )
    assert spark.range(1).select(run_randomness_tests(F.lit(token))).first()[
        0
    ].asDict() == pytest.approx(expected, abs=0.05)


def test_encoding_is_detected_and_rejection_rates_match_significance_level(spark):
    rows = [
        (0, token, encoding)
        for encoding in ("hex", "base32", "base36")
        for token in random_tokens(encoding, 120, 200)
    ]
    actual = (
        documents(spark, rows)
        .select(
            "lang", detect_encoding(F.col("text")), run_randomness_tests(F.col("text"))
        )
        .collect()
    )
    assert all(expected == detected for expected, detected, _ in actual)
    for name in RANDOMNESS_TESTS:
        assert (
            0.05
            < sum(p_values[name] < 0.1 for _, _, p_values in actual) / len(actual)
            < 0.15
        )


def test_local_fdr_decreases_with_token_length(spark):
    rows = [
        (length, token)
        for length in (16, 32, 128)
        for token in random_tokens("base62", length, 99)
    ]
    medians_df = (
        documents(spark, rows)
        .groupBy("doc_id")
        .agg(F.median(local_false_discovery_rate(F.col("text"))))
    )
    short_fdr, medium_fdr, long_fdr = (fdr for _, fdr in sorted(medians_df.collect()))
    assert short_fdr > 3 * medium_fdr > 9 * long_fdr


def test_detects_random_tokens_and_ignores_structured_tokens(spark):
    secrets = [
        token
        for encoding in ("hex", "base32", "base62", "base64")
        for token in random_tokens(encoding, 40, 250)
    ]
    tokens = secrets + NON_RANDOM_TOKENS + random_tokens("base64", 200_000, 1)
    rows = [
        (n, f"😀 {generate_text(n, 30)} ({token}) {generate_text(n, 5)}")
        for n, token in enumerate(tokens)
    ]
    scanned_rows = scan_secrets(documents(spark, rows), rules=()).collect()
    detected = Counter(
        row.text[span.start : span.end] for row in scanned_rows for span in row.secrets
    )
    assert (
        detected.pop(tokens[-1]) == 1
        and detected.keys() <= set(secrets)
        and len(detected) >= 0.9 * len(secrets)
    )


def test_flags_largest_token_set_within_per_document_fdr_threshold(spark):
    tokens = random_tokens("base36", 20, 40)
    tokens = [token for token in tokens if not token.isalpha()]
    local_fdrs = (
        documents(spark, enumerate(tokens))
        .select(local_false_discovery_rate(F.col("text")), "text")
        .collect()
    )
    ranked = sorted(local_fdrs)
    expected = {
        token
        for rank, (_, token) in enumerate(ranked, 1)
        if sum(fdr for fdr, _ in ranked[:rank]) <= 0.01 * rank
    }
    row = scan_secrets(
        documents(spark, [(1, " ".join(tokens))]), false_discovery_rate=0.01
    ).first()
    assert {
        row.text[span.start : span.end] for span in row.secrets
    } == expected and 0 < len(expected) < len(tokens)


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
