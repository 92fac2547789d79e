"""From raw documents to training shards: identify, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the last return the
``documents`` schema. Every stage processes full texts without truncation, passes extra columns through regardless of
name (unless the last stage adds a column with the same name), and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.documents import read_table
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.language import drop_unidentified, train_language_model
from tillhouse.llm.mixing import cyclic_weights, mix_documents
from tillhouse.llm.queries import (
    MIX,
    SHARD_DIMENSIONS,
    SHARDS,
    SOURCE_WEIGHTS,
    row_size_bytes,
)
from tillhouse.llm.sharding import hilbert_shards, write_shards
from tillhouse.session import build_session
from tillhouse.sources.folders import Scratch


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or an ambiguous language.

    Null texts, empty texts and language ties are dropped. Duplicate rows get the same result; null labels are allowed.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts with no words never match. Null ids sort last. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark, either verbatim or reparameterised.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each one zero, one or two times.

    A null source sorts last, and ties go to the first source. Texts with no words are skipped. Duplicates each count.
    """
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX)


def lay_out_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Partition along a Hilbert curve into similarly sized shards, adding ``curve_index``, ``shard`` and ``slot``.

    Null metadata sorts first and null text counts as zero bytes. Every row gets its own slot, even ties and duplicates.
    """
    return hilbert_shards(docs, SHARD_DIMENSIONS, SHARDS, size=row_size_bytes())


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", lay_out_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory for the next stage to read.

    The first stage drops null and empty texts; the second drops duplicates. Null ids, languages and sources are kept,
    as are extra columns. With no language labels, no text is treated as ambiguous. Empty input gives empty output.
    """
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard, plus the bounds ``read_shards`` uses for shard pruning."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    sharded_df = run(build_session("corpus-pipeline"), args.corpus)
    write_shards(sharded_df, args.output, SHARD_DIMENSIONS)


if __name__ == "__main__":
    main()
