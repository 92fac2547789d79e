"""Detect benchmark items in training documents, including copies whose numbers, names or units were changed.

Both sides are normalized to templates: lowercase words without punctuation, with a typed placeholder (slot) for each
number, name and unit. Sliding windows (n-grams) over the templates are joined by hash. Windows that match at the same
relative offset form an alignment, which is valid if its slots are consistent: wherever the item repeats a value, the
document must repeat its corresponding value. For example, "Ann gives Bo 3 kg ... how much has Ann?" matches
"Eve gives Max 7 lb ... how much has Eve?", but not the different question ending in "Max". An alignment that leaves
at least half of the values unchanged is treated as an edited copy and is also valid.

A window containing only placeholders would match any table or list of names, so it is hashed by its values instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import bind_once
from tillhouse.functions.columns import struct_of
from tillhouse.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    materialize_for_join,
    text_or_empty,
    unpack_row,
    join_findings,
)
from tillhouse.llm.expressions import with_computed_columns
from tillhouse.llm.sieve import apply_bloom_filter
from tillhouse.sources.folders import Scratch

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number and unit vocabulary. Symbols count as units only next to a digit, and words only after a number.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
UNIT_SYMBOLS = "$ € £ ¥ % °".split()
UNIT_WORDS = """
mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
mile miles mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
ml l liter liters litre litres cup cups gallon gallons ms s sec second seconds min minute minutes h hr hour hours
day days week weeks month months year years mph kph cent cents dollar dollars euro euros yen percent degree degrees
""".split()

_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_TOKEN_PATTERN = rf"{_CAPITALIZED_WORD_PATTERN}(?:\s++{_CAPITALIZED_WORD_PATTERN}){{0,2}}|[\p{{L}}\p{{M}}]++|\d++(?:[.,]\d++)*+|[$€£¥](?=\d)|(?<=\d)[%°€]"


@dataclass(frozen=True)
class LeakThresholds:
    """Leak detection thresholds, with lengths measured in template tokens.

    An item has leaked if valid alignments cover at least the ``coverage`` fraction of it and at least ``min_tokens``
    tokens (or all of a shorter item), or if a single alignment covers at least ``passage_tokens`` tokens.
    Items shorter than ``window`` tokens are ignored.
    """

    window: int = 5
    coverage: float = 0.5
    min_tokens: int = 10
    passage_tokens: int = 13


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The result contains the document's identity columns,
    ``item_id``, the item's ``coverage`` and a ``reparameterised`` flag. Document windows are Bloom-filtered map-side,
    so few non-matching rows are shuffled even when the benchmark index is too large to broadcast.
    """
    benchmark_index = materialize_for_join(
        _build_benchmark_windows(benchmark, thresholds.window),
        Scratch(docs.sparkSession, "benchmark"),
    )
    doc_windows = _explode_windows(
        docs.select(*identity_columns(), text_or_empty()), thresholds.window
    )
    candidates = apply_bloom_filter(doc_windows, benchmark_index, "window").select(
        *IDENTITY_COLUMNS,
        "window",
        "at",
        F.slice("tokens", F.col("at") + 1, thresholds.window).alias("found"),
    )
    bindings = F.transform(
        "slots",
        lambda slot: struct_of(
            given=slot.value, found=_normalize_slot_value(F.col("found")[slot.place])
        ),
    )
    group_keys = [*IDENTITY_COLUMNS, "item_id", "spelling", "item_tokens"]
    alignments = (
        candidates.join(benchmark_index, "window")
        .groupBy(*group_keys, F.col("at") - F.col("item_at"))
        .agg(
            _collect_union(
                F.sequence("item_at", F.col("item_at") + thresholds.window - 1)
            ).alias("covered"),
            _collect_union(bindings).alias("bindings"),
        )
    )
    binding_count = F.size("bindings")
    unchanged_count = F.size(
        F.filter("bindings", lambda binding: binding.given == binding.found)
    )
    is_valid = (binding_count == F.size(F.array_distinct("bindings.given"))) | (
        2 * unchanged_count >= binding_count
    )
    item_length = F.col("item_tokens")
    covered = F.col("covered")
    required_tokens = F.greatest(
        item_length * thresholds.coverage,
        F.least(item_length, F.lit(thresholds.min_tokens)),
    )
    # Use the best-matching case variant, so a variant without name slots cannot bypass the slot consistency check.
    variant_result = struct_of(
        matched=F.col("matched") / item_length,
        leaks=(covered >= required_tokens)
        | (F.col("longest") >= thresholds.passage_tokens),
        coverage=covered / item_length,
        same_values="same_values",
    )
    return (
        alignments.groupBy(*group_keys)
        .agg(
            F.size(_collect_union(covered)).alias("matched"),
            F.size(_collect_union(F.when(is_valid, covered))).alias("covered"),
            F.max(F.when(is_valid, F.size(covered)).otherwise(0)).alias("longest"),
            F.bool_and(unchanged_count == binding_count).alias("same_values"),
        )
        .groupBy(*IDENTITY_COLUMNS, "item_id")
        .agg(F.max(variant_result).alias("best"))
        .filter("best.leaks")
        .select(
            *IDENTITY_COLUMNS,
            "item_id",
            "best.coverage",
            (~F.col("best.same_values")).alias("reparameterised"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (leaked item count) and ``leak`` (the highest-coverage leak, or null).

    Null and empty texts on either side never match, and long texts are not truncated. Coverage ties are broken by the
    lowest item ID. Duplicate rows get the same result, and items sharing an ID (including null) count as one item.
    An empty benchmark flags no documents, and an empty ``docs`` yields an empty DataFrame.
    """
    top_leak = F.min_by(
        F.struct("item_id", "coverage", "reparameterised"),
        F.struct(-F.col("coverage"), "item_id"),
    )
    leaks = find_benchmark_leaks(docs, benchmark, thresholds)
    joined = join_findings(
        docs,
        leaks.groupBy(*IDENTITY_COLUMNS).agg(
            F.count("*").alias("items"), top_leak.alias("leak")
        ),
    )
    return unpack_row(
        joined,
        contaminated=F.isnotnull("items"),
        n_items=F.zeroifnull("items"),
        leak="leak",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    contaminated_keys = (
        find_benchmark_leaks(docs, benchmark, thresholds)
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
    return unpack_row(join_findings(docs, contaminated_keys, "left_anti"))


def tokenize(text: Column) -> Column:
    """Extract words, numbers and unit symbols as written. Up to three consecutive capitalized words form one name token."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def to_template(tokens: Column) -> Column:
    """Replace numbers, names and units with typed placeholders and lowercase all other tokens.

    Without a lexicon, the first word of a sentence is indistinguishable from a name, so both sides treat it as one.
    """

    def normalize_token(token: Column, index: Column) -> Column:
        prev_token = F.get(tokens, index - 1)
        follows_number = _starts_with_digit(prev_token) | F.lower(prev_token).isin(
            NUMBER_WORDS
        )
        normalized = bind_once(
            F.lower(token),
            lambda word: F.when(
                _starts_with_digit(word) | word.isin(NUMBER_WORDS), NUMBER
            )
            .when(
                word.isin(UNIT_WORDS + UNIT_SYMBOLS)
                & (word.isin(UNIT_SYMBOLS) | follows_number),
                UNIT,
            )
            .when(token.rlike(rf"\A{_CAPITALIZED_WORD_PATTERN}"), NAME)
            .otherwise(word),
        )
        # Fast path: most tokens are plain words and can skip the remaining checks.
        is_plain = (
            (F.lower(token) == token)
            & ~token.isin(NUMBER_WORDS + UNIT_WORDS + UNIT_SYMBOLS)
            & (token >= ":")
        )
        return F.when(is_plain, token).otherwise(normalized)

    return F.transform(tokens, normalize_token)


def _starts_with_digit(token: Column) -> Column:
    return (token >= "0") & (token < ":")


def _normalize_slot_value(token: Column) -> Column:
    """Return the token's last word in lowercase, so "If Ann" and "Ann" resolve to the same name."""
    return F.lower(F.regexp_extract(token, r"\S+\z", 0))


def _normalize_literal_text(tokens: Column) -> Column:
    """Join the tokens into a single lowercase string.

    A name at either end is trimmed to its innermost word, since it may include capitalized words outside the copied text.
    """
    return F.lower(
        F.regexp_replace(F.array_join(tokens, "|"), r"\A[^|]*\s|\s++(?:[^|]*+\z)?", "")
    )


def _collect_union(array_col: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _explode_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per window, with its hash (``window``), offset (``at``) and the text's ``tokens`` and ``template``."""
    tokenized = bind_once(
        tokenize(F.col("text")),
        lambda tokens: struct_of(tokens=tokens, template=to_template(tokens)),
    )
    window_template = [
        F.col("template")[F.col("at") + offset] for offset in range(width)
    ]
    all_placeholders = reduce(
        and_, (token.isin(NUMBER, NAME, UNIT) for token in window_template)
    )
    literal_text = _normalize_literal_text(F.slice("tokens", F.col("at") + 1, width))
    return (
        with_computed_columns(texts, both=tokenized)
        .select(*texts.drop("text").columns, "both.*")
        .filter(F.size("tokens") >= width)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("tokens") - width)))
        .withColumn(
            "window",
            F.when(all_placeholders, F.xxhash64(literal_text)).otherwise(
                F.xxhash64(*window_template)
            ),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each benchmark item's windows and their slots.

    Names cannot be detected in all-lowercase or all-uppercase text, so both case variants are indexed as well.
    """
    text = text_or_empty()
    case_variants = (
        benchmark.select(
            "item_id",
            F.explode(F.array(text, F.lower(text), F.upper(text))).alias("text"),
        )
        .distinct()
        .withColumn("spelling", F.hash("text"))
    )
    start = F.col("at")
    slot_offsets = F.filter(
        F.lit(list(range(width))),
        lambda offset: F.col("template")[start + offset].isin(NUMBER, NAME, UNIT),
    )
    slots = F.transform(
        slot_offsets,
        lambda offset: struct_of(
            place=offset, value=_normalize_slot_value(F.col("tokens")[start + offset])
        ),
    )
    return (
        _explode_windows(case_variants, width)
        .withColumns(
            {"item_at": start, "item_tokens": F.size("tokens"), "slots": slots}
        )
        .select("window", "item_id", "spelling", "item_at", "item_tokens", "slots")
    )
