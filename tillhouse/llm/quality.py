"""Quality filters based on simple counts and on a text's distance from its language profile.

Prose in a given language has a stable distribution of character classes and common words. Tables, keyword lists,
all-caps text and symbol noise deviate from it, as measured by the Jensen-Shannon distance between the histograms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import bind_once
from tillhouse.functions.columns import struct_of
from tillhouse.llm.documents import text_or_empty, unpack_row, pack_row
from tillhouse.llm.expressions import (
    WHITESPACE,
    count_characters,
    total,
    replace_whitespace,
    with_computed_columns,
    words,
)
from tillhouse.operators.merge import first_per_key
from tillhouse.sources.folders import Scratch

_SYMBOLS = r"#*$%\&|<>"
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{M}"
# Uppercase letters, digits and sentence punctuation. Plain letters, whitespace and "other" are three more classes.
_MARKED_CHAR_CLASSES = (r"\p{Lu}", r"\p{N}", r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，""")
_NUM_CHAR_CLASSES = len(_MARKED_CHAR_CLASSES) + 3
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and common word distributions. The last word share covers all other words."""

    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text. Distance checks require a minimum length and allow for sampling noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.2
    min_class_characters: int = 200
    min_histogram_words: int = 50


def build_language_profiles(
    docs: DataFrame,
    num_common_words: int = 12,
    max_word_length: int = 5,
    min_words: int = 1000,
    max_languages: int = 500,
) -> dict[str, LanguageProfile]:
    """Build a profile for each non-null ``lang`` with at least ``min_words`` words, without sampling.

    Common words approximate the language's function words: they are the most frequent words of up to
    ``max_word_length`` plain letters, with ties broken by code point. Raises ``ValueError`` if there are more than
    ``max_languages`` languages, which bounds the data collected to the driver.
    """
    word, count = F.col("word"), F.col("count")
    texts = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string").alias("lang"), text_or_empty()
    )
    vocabulary = Scratch(docs.sparkSession, "vocabulary").keep(
        texts.select("lang", F.explode(words(F.col("text"))).alias("word"))
        .groupBy(
            "lang",
            F.when(F.length(word) <= max_word_length, word).otherwise("").alias("word"),
        )
        .count()
    )
    plain_words_df = vocabulary.filter(word.rlike(rf"\A[{_PLAIN_LETTERS}]+\z"))
    common_words_df = first_per_key(
        plain_words_df, ["lang"], [count.desc(), word], num_common_words
    )
    class_sums = F.array(
        *(F.sum(F.col("classes")[index]) for index in range(_NUM_CHAR_CLASSES))
    )
    language_rows = (
        vocabulary.groupBy("lang")
        .agg(F.sum(count).alias("words"))
        .filter(F.col("words") >= min_words)
        .join(
            common_words_df.groupBy("lang").agg(
                F.sort_array(F.collect_list(F.struct(word, count))).alias("common")
            ),
            "lang",
        )
        .join(
            _with_char_class_counts(texts)
            .groupBy("lang")
            .agg(class_sums.alias("classes")),
            "lang",
        )
        .limit(max_languages + 1)
        .collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"more than {max_languages} languages")

    def build_profile(row) -> LanguageProfile:
        counts = dict(row.common)
        word_counts = [*counts.values(), row.words - sum(counts.values())]
        class_shares = [n / sum(row.classes) for n in row.classes]
        return LanguageProfile(
            class_shares, list(counts), [n / row.words for n in word_counts]
        )

    return {row.lang: build_profile(row) for row in sorted(language_rows)}


def score_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality counts, distances (0 to 1) from the profile for each row's ``lang``, and pass/fail flags.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once). ``base_failed`` is true if the
    text is too short or too repetitive. ``kept`` is true if it passes those checks and neither ``class_distance`` nor
    ``word_distance`` exceeds its threshold.

    Null text is treated as empty and fails. Long texts are not truncated. A distance is null if the text is below its
    minimum length. A null or unknown language is compared with the nearest profile; with no profiles, only the counts
    apply. Rows are scored independently, including duplicates. Empty input returns an empty DataFrame.
    """
    text, n_words = F.col("text"), F.col("n_words")
    class_counts_df = _with_char_class_counts(
        docs.select(
            pack_row(), text_or_empty(), F.col("lang").cast("string").alias("lang")
        )
    )
    words_df = with_computed_columns(class_counts_df, words=words(text))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("visible"),
        "n_symbols": count_characters(F.col("marked"), _SYMBOLS),
        "n_dup_lines": bind_once(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    counts_df = with_computed_columns(
        words_df, **{name: value.cast("long") for name, value in counts.items()}
    )
    n_chars = total("classes")
    class_distance, word_distance = _profile_distances(profiles)
    metrics_df = with_computed_columns(
        counts_df,
        class_distance=F.when(
            n_chars >= max(thresholds.min_class_characters, 1), class_distance
        ),
        word_distance=F.when(
            n_words >= max(thresholds.min_histogram_words, 1), word_distance
        ),
    )
    num_word_bins = max(
        (len(profile.word_shares) for profile in profiles.values()), default=1
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_class_outlier = _exceeds_threshold(
        "class_distance", thresholds.max_class_distance, _NUM_CHAR_CLASSES, n_chars
    )
    is_word_outlier = _exceeds_threshold(
        "word_distance", thresholds.max_word_distance, num_word_bins, n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | is_class_outlier | is_word_outlier),
    }
    return unpack_row(metrics_df, *counts, "class_distance", "word_distance", **flags)


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence, in bits. ``counts`` must not be all zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def normalise(histogram: Column) -> Column:
        return bind_once(
            total(histogram),
            lambda total_count: F.transform(
                histogram, lambda count: count / total_count
            ),
        )

    terms = F.zip_with(
        bind_once(counts, normalise),
        probabilities,
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))


def _profile_distances(
    profiles: Mapping[str, LanguageProfile],
) -> tuple[Column, Column]:
    """Return the character class and common word distances to the row's profile, falling back to the nearest."""
    if not profiles:
        return F.lit(None).cast("double"), F.lit(None).cast("double")
    all_profiles = F.array(
        *(
            struct_of(
                classes=F.lit(profile.class_shares),
                words=F.lit(profile.common_words),
                shares=F.lit(profile.word_shares),
            )
            for profile in profiles.values()
        )
    )
    position = F.array_position(F.lit(list(profiles)), F.col("lang")).cast("int")
    candidates = F.when(position > 0, F.slice(all_profiles, position, 1)).otherwise(
        all_profiles
    )
    all_common_words = sorted(
        {word for profile in profiles.values() for word in profile.common_words}
    )

    def min_word_distance(matched_words: Column) -> Column:
        def distance_to(profile: Column) -> Column:
            counts = F.transform(
                profile.words,
                lambda word: F.size(matched_words)
                - F.size(F.array_remove(matched_words, word)),
            )
            histogram = bind_once(
                counts,
                lambda common_counts: F.array_append(
                    common_counts, F.size("words") - total(common_counts, "int")
                ),
            )
            return jensen_shannon_distance(histogram, profile.shares)

        return F.array_min(F.transform(candidates, distance_to))

    return (
        F.array_min(
            F.transform(
                candidates,
                lambda profile: jensen_shannon_distance(
                    F.col("classes"), profile.classes
                ),
            )
        ),
        bind_once(
            F.filter("words", lambda word: word.isin(all_common_words)),
            min_word_distance,
        ),
    )


def _exceeds_threshold(
    distance_column: str, threshold: float, num_bins: int, sample_size: Column
) -> Column:
    """Check whether a distance exceeds the threshold after allowing for sampling noise.

    A sample of size n from the profile itself diverges by about (num_bins - 1) / (8 n ln 2). Twice that is added to
    the squared threshold as a tolerance.
    """
    noise = F.try_divide(F.lit((num_bins - 1) / (8 * math.log(2))), sample_size)
    return F.coalesce(
        F.pow(distance_column, 2) > threshold**2 + 2 * noise, F.lit(False)
    )


def _with_char_class_counts(texts: DataFrame) -> DataFrame:
    """Add per-class counts (``classes``), the non-whitespace count (``visible``) and the ``marked`` characters.

    Marked characters are neither plain letters nor whitespace. They are rare, so the expensive class patterns run on
    them rather than on the full text.
    """
    text = F.col("text")
    marked = F.col("marked")
    visible = F.col("visible")
    prefiltered_text = F.regexp_replace(text, f"[{WHITESPACE}{ascii_lowercase}]+", "")
    marked_df = with_computed_columns(
        texts,
        marked=F.regexp_replace(prefiltered_text, f"[{_PLAIN_LETTERS}]+", ""),
        visible=F.length(F.replace(replace_whitespace(text), F.lit(" "))),
    )
    counts_df = with_computed_columns(
        marked_df,
        named=F.array(
            *(
                count_characters(marked, char_class)
                for char_class in _MARKED_CHAR_CLASSES
            )
        ),
    )
    other_counts = F.array(
        visible - F.length(marked),
        F.length(text) - visible,
        F.length(marked) - total("named", "int"),
    )
    return with_computed_columns(counts_df, classes=F.concat("named", other_counts))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash finds a small set of candidates, and sorting those by their words confirms the true duplicates.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def find_adjacent_duplicates(sorted_values: Column) -> Column:
            return F.filter(
                sorted_values,
                lambda x, i: key(x).isin(
                    *(key(F.get(sorted_values, i + offset)) for offset in (-1, 1))
                ),
            )

        return bind_once(F.sort_array(values), find_adjacent_duplicates)

    def format_ngram(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.concat_ws(" ", *ngram_at(start), start)

    def word_positions(ngram: Column) -> Column:
        start = F.substring_index(ngram, " ", -1).cast("int")
        return F.sequence(start, start + _REPEAT_WINDOW - 1)

    placeholders = F.array_repeat(F.lit(0), F.size(tokens) - _REPEAT_WINDOW + 1)
    packed_hashes = F.transform(
        placeholders,
        lambda _, i: F.shiftleft(F.hash(*ngram_at(i)).cast("long"), 32) + i,
    )
    candidates = F.transform(
        find_duplicates(
            packed_hashes, lambda packed_hash: F.shiftright(packed_hash, 32)
        ),
        format_ngram,
    )
    duplicates = find_duplicates(
        candidates, lambda ngram: F.substring_index(ngram, " ", _REPEAT_WINDOW)
    )
    return F.size(F.array_distinct(F.flatten(F.transform(duplicates, word_positions))))
