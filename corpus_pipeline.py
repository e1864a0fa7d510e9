"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the output of the previous one. Every stage but the last returns only the columns
of ``documents``; other columns are dropped. Empty input produces empty output. Null text is treated
as an empty string, and rows that share a ``doc_id`` are treated as one document. See each
operator's module in ``threadmood.llm`` for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm import decontamination, jaccard, line_dedup, mixing, queries
from threadmood.llm.corpus import conform_to_schema, read_table
from threadmood.sources.scratch import ScratchDirectory, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return conform_to_schema(
        queries.quality_classifier(spark, docs, sf_dir).keep_good(docs), "documents"
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents this leaves blank."""
    deduped_df = line_dedup.drop_repeated_lines(conform_to_schema(docs, "documents"))
    remaining_df = deduped_df.where(r"n_dropped = 0 OR text RLIKE '\\S'")
    return conform_to_schema(
        remaining_df.withColumn("n_chars", F.length("text")), "documents"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return jaccard.drop_near_duplicates(conform_to_schema(docs, "documents"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from one."""
    benchmark = decontamination.add_long_line_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(
        conform_to_schema(docs, "documents"), benchmark
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target language weights."""
    docs = conform_to_schema(docs, "documents")
    return mixing.resample(docs, queries.language_rates(spark, docs, sf_dir))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDirectory(spark, "stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "training-mix")
