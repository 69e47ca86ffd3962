"""Queries that run each operator on its full input table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each at
``<name>.parquet``. The models hold out a fold of the documents, chosen by a checksum of the id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import (
    byte_cnn,
    licences,
    packing,
    perspectives,
    quality_rules,
    suffix_tree,
    toxicity,
)
from adtally.llm.decontamination import with_leaks
from adtally.llm.near_duplicates import NearDuplicateMatcher, group_near_duplicates
from adtally.llm.tables import select_id_and_text, read_labels, read_table
from adtally.llm.warc import WarcArchive
from adtally.workspace import stored, new_work_folder

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_SCORE = 0.7


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity with a suffix tree trained on 90% of the documents."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(0, 10)
    model = suffix_tree.fit(docs.where(~held_out))
    return suffix_tree.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
        "mean_depth",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level CNN trained on three quarters of the labels."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(2, 4)
    model = byte_cnn.fit(docs, read_labels(spark, data_dir, "quality").where(~held_out))
    return _predict(docs, held_out, byte_cnn.quality_score(model))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with token ids and a loss mask."""
    return perspectives.with_token_masks(
        perspectives.build_perspective_examples(
            read_table(spark, data_dir, "conversations")
        )
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and the matching paragraphs."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    return licences.with_licences(docs, licences.fit(docs)).select(
        "doc_id", "licences", "findings"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a factorization machine trained on two thirds of the labels."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(1, 3)
    model = toxicity.fit(docs, read_labels(spark, data_dir, "toxic").where(~held_out))
    return _predict(docs, held_out, toxicity.toxicity_score(model))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read them back through the index and return each record's metadata."""
    archive = WarcArchive(spark, new_work_folder(spark, "archive")).write(
        read_table(spark, data_dir, "pages")
    )
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    return archive.read().select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to", "url"
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and filter result, using thresholds certified per language."""
    stats = stored(
        quality_rules.compute_text_stats(
            read_table(spark, data_dir, "documents"), "doc_id", "lang"
        )
    )
    calibration = quality_rules.calibrate_thresholds(
        stats, read_labels(spark, data_dir, "quality"), "lang"
    )
    results = quality_rules.apply_quality_rules(stats, calibration, "lang")
    base_count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *base_count_columns, "base_failed", "kept", "failed_rules"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents with a similarity of at least 0.85."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDuplicateMatcher(threshold=0.85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matched items and their positions."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "nvl(array_max(leaks.similarity), 0) AS similarity",
        "leaks",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that preserve the corpus's source mix, and return each piece's position."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _predict(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_SCORE).cast("int")
    )
