"""Jobs that run the corpus operators on a folder containing the ``documents``, ``pages`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.documents import read_table, text_or_empty
from tillhouse.llm.jaccard import jaccard_components
from tillhouse.llm.language import identify_language, train_language_model
from tillhouse.llm.lines import drop_shared_lines
from tillhouse.llm.mixing import MixConfig, cyclic_weights, sample_blocks
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality import build_language_profiles, score_quality
from tillhouse.llm.secret_scan import RANDOM_KIND, RULES, scan_secrets
from tillhouse.llm.sharding import hilbert_shards
from tillhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tillhouse.sources.folders import Scratch, new_shared_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX = MixConfig(budget=1.5, max_epochs=2)
SHARDS = 40
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
ROW_OVERHEAD_BYTES = 16


def row_size_bytes() -> Column:
    """Return a document's size in a shard, in bytes."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def passage_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus its repeated and removed byte counts."""
    deduplicated_df = remove_repeated_passages(_read_documents(spark, source))
    return deduplicated_df.select("doc_id", "repeated_bytes", "removed_bytes", "text")


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_components(
        _read_documents(spark, source), width=4, threshold=0.85
    ).drop("text")


def archive_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in ``output`` or scratch space, then read back each page's record metadata."""
    folder = output or new_shared_folder(spark, "archives")
    write_archives(read_table(spark, source, "pages"), folder)
    records = read_archives(spark, folder).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    index_df = Scratch(spark, "archive-index").keep(records.drop("payload"))
    resolved_df = resolve_revisits(index_df, "payload_bytes")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets: counts per rule, a digest of rule-based spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(_read_documents(spark, source)).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def shard_layout(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by source, language and length.

    ``law`` names the balancing criterion. Shard boundaries are recomputed when the shard count changes, so
    ``grown_shard`` is always null.
    """
    docs = read_table(spark, source, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        row_size_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return hilbert_shards(docs, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size, capped at two epochs."""
    docs = _read_documents(spark, source, "source")
    sampled_df = sample_blocks(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX)
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents containing benchmark items, with the best match's coverage and whether its values were changed."""
    return flag_contamination(
        _read_documents(spark, source), read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        "n_items",
        F.zeroifnull("leak.coverage").alias("coverage"),
        F.coalesce("leak.reparameterised", F.lit(False)).alias("reparameterised"),
        "leak.item_id",
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines shared with lower-id documents, and return line counts and a digest of the remaining text."""
    deduplicated_df = drop_shared_lines(_read_documents(spark, source))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = _read_documents(spark, source, "lang").withColumn("held_out", held_out)
    predictions = identify_language(
        docs.drop("lang"), train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality counts, pass/fail flags and distances from the corpus profile for its language."""
    docs = _read_documents(spark, source, "lang")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = score_quality(docs, build_language_profiles(docs))
    return scored_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def _read_documents(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, source, "documents").select(
        "doc_id", "text", *extra_columns
    )
