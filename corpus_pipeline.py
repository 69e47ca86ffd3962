"""Filter out toxic, low-quality, near-duplicate and contaminated documents, then pack the rest into training windows.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. The four
filter stages preserve all input columns unchanged, regardless of their names. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import near_duplicates, packing, quality_rules, toxicity
from adtally.llm.decontamination import with_leaks
from adtally.llm.queries import DECISION_SCORE
from adtally.llm.tables import read_labels, read_table
from adtally.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on all toxicity labels and drop rows whose text it flags. Null text is treated as empty."""
    model = toxicity.fit(docs, read_labels(spark, sf_dir, "toxic"))
    return docs.where(toxicity.toxicity_score(model) < DECISION_SCORE)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the base quality rules or their language's certified thresholds. Null or empty text fails."""
    return quality_rules.filter_by_quality(
        docs, read_labels(spark, sf_dir, "quality"), "lang"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster (similarity threshold 0.8). Rows with null IDs are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    nested_df = docs.select("text", F.struct("*").alias("document"))
    return (
        with_leaks(nested_df, read_table(spark, sf_dir, "benchmark"))
        .where("size(leaks) = 0")
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token ID segments packed into mixed windows. Null or empty text yields one EOS token."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
