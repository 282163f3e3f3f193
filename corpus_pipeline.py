"""Turn raw documents into packed training sequences: filter, deduplicate, and pack.

Each stage consumes the output of the previous one. Both classifiers are trained on the labelled documents in the
source directory, so their predictions do not depend on earlier stages. Every stage except packing preserves the
input schema and returns rows unmodified. Null text is treated as empty, and empty input produces empty output.
Long documents are never truncated: every stage evaluates the full text.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.llm import jobs
from rosterflow.llm.exact_dedup import drop_exact_duplicates
from rosterflow.llm.quality import drop_low_quality
from rosterflow.llm.simhash import drop_near_duplicates
from rosterflow.llm.toxicity import drop_toxic
from rosterflow.sources.scratch import write_scratch_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the toxicity classifier. Duplicate rows and null ids get no special handling."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXICITY.threshold)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Duplicate rows and null ids get no special handling."""
    return drop_low_quality(
        docs, jobs.quality_model(spark, sf_dir), jobs.QUALITY.threshold
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively by SimHash distance, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's tokens into chunks and pack them into 1,024-token sequences that match the source mix."""
    return jobs.piece_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared checkpoint directory."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
