"""Statistical randomness tests for short tokens, implemented as column expressions.

Each token is tested against the smallest encoding alphabet that contains all its characters. A random token's symbols
are uniform and independent over that alphabet, so each p-value is uniform. Words, paths and counters fail at least
one test.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.arrays import bind_once
from tillhouse.functions.columns import struct_of
from tillhouse.llm.expressions import count_characters, total

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase

# Alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base32_lower": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base58": re.sub("[0OIl]", "", _ALPHANUMERIC),
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64_url": _ALPHANUMERIC + "-_",
    "base64_mixed": _ALPHANUMERIC + "+/-_",
}
RANDOMNESS_TESTS = ("symbols", "classes", "runs", "serial")

_CHAR_CLASSES = ("0-9", "A-Z", "a-z", r"+/_\-")
# Number of symbols over which a non-random token is expected to lower each p-value by another factor of e.
_SYMBOLS_PER_EVIDENCE = 4


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding that contains all of the token's characters, or null if none does."""
    conditions = {
        name: token.rlike(rf"\A[{re.escape(alphabet)}]+\z")
        for name, alphabet in ENCODINGS.items()
    }
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def run_randomness_tests(token: Column) -> Column:
    """Return a struct with a p-value for each of ``RANDOMNESS_TESTS``. The token must have at least two characters.

    ``symbols`` and ``classes`` are chi-squared uniformity tests over individual symbols and over character classes
    (digits, uppercase, lowercase and punctuation); the latter retains power for tokens shorter than their alphabet.
    ``runs`` counts transitions between the two halves of the alphabet, and ``serial`` tests lag-1 autocorrelation.
    """
    alphabets = F.create_map(
        *(F.lit(part) for entry in ENCODINGS.items() for part in entry)
    )

    def compute_p_values(alphabet: Column, centred: Column) -> Column:
        num_pairs = F.size(centred) - 1
        base = F.length(alphabet)
        products = F.zip_with(
            F.slice(centred, 1, num_pairs),
            F.slice(centred, 2, num_pairs),
            lambda x, y: x * y,
        )
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        return struct_of(
            symbols=_symbol_uniformity_p_value(token, alphabet),
            classes=_class_uniformity_p_value(token, alphabet),
            runs=2
            * _normal_tail(F.abs(2 * sign_changes - num_pairs) / F.sqrt(num_pairs)),
            serial=2
            * _normal_tail(
                F.abs(total(products)) / ((base * base - 1) / 12 * F.sqrt(num_pairs))
            ),
        )

    def run_for_alphabet(alphabet: Column) -> Column:
        centred = F.transform(
            F.split(token, ""),
            lambda symbol: F.instr(alphabet, symbol) - (F.length(alphabet) + 1) / 2,
        )
        return bind_once(centred, lambda values: compute_p_values(alphabet, values))

    return bind_once(alphabets[detect_encoding(token)], run_for_alphabet)


def local_false_discovery_rate(token: Column) -> Column:
    """Return the posterior probability that a token is not random, given its p-values and length.

    The tests have little power on short tokens, so passing them is weak evidence. The p-values of non-random tokens
    are therefore modelled as Beta(a, 1), with a decreasing as length grows, under equal prior odds. The likelihood
    ratio depends on the p-values only through their product, as in Fisher's method.
    """
    shape = 1 / (1 + F.length(token) / _SYMBOLS_PER_EVIDENCE)

    def compute_posterior(p_values: Column) -> Column:
        log_product = sum(
            F.log(F.greatest(p_values[name], F.lit(1e-300)))
            for name in RANDOMNESS_TESTS
        )
        return 1 / (
            1 + F.exp((1 - shape) * log_product - len(RANDOMNESS_TESTS) * F.log(shape))
        )

    return bind_once(run_randomness_tests(token), compute_posterior)


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    length = F.octet_length(token)
    base = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(length - F.octet_length(F.replace(token, symbol)), 2),
    )
    return _chi_squared_tail(total(squared_counts) * base / length - length, base - 1)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(char_class: str) -> Column:
        expected = (
            count_characters(alphabet, char_class)
            / F.length(alphabet)
            * F.length(token)
        )
        return F.try_divide(
            F.pow(count_characters(token, char_class) - expected, 2), expected
        )

    terms = F.array_compact(F.array(*map(chi_squared_term, _CHAR_CLASSES)))
    return bind_once(
        terms, lambda values: _chi_squared_tail(total(values), F.size(values) - 1)
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Return the standard normal upper tail probability using Page's logistic approximation, accurate to 0.0002."""
    return bind_once(
        z_score, lambda z: 1 / (1 + F.exp(1.5976 * z + 0.070566 * F.pow(z, 3)))
    )
