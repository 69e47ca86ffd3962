"""Draw size-limited training samples for the classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.tables import select_id_and_text


def bottom_k_sample(df: DataFrame, sample_size: int, population_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the lowest ``draw``, a 64-bit hash of each population member.

    Prefiltering to the low end of the hash range keeps the final task's input small regardless of population size.
    """
    fraction = min(1.0, (4 * sample_size + 100) / max(population_size, 1))
    return (
        df.where(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``draw``, ``text`` and ``label`` for up to ``max_rows`` whole documents totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null labels and ids are ignored, and conflicting labels
    resolve to 1. Documents are sampled in order of ``draw``, a hash of their id, skipping any that exceed the
    remaining byte budget. The sample does not depend on how the tables are partitioned.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
    valid_labels = valid_labels.groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    ).agg(F.expr("int(max(label)) AS label"))
    sampled_labels = bottom_k_sample(
        valid_labels.withColumn("draw", F.xxhash64("doc_id")),
        max_rows,
        valid_labels.count(),
    )
    texts = select_id_and_text(docs)
    doc_sizes = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "draw", "label"
    )
    doc_sizes = doc_sizes.agg(
        F.expr("sum(nvl(octet_length(text), 0)) AS bytes"), F.count("*").alias("rows")
    )
    doc_sizes = doc_sizes.toArrow().sort_by("draw")

    within_budget = np.zeros(len(doc_sizes), bool)
    for i, (n_bytes, n_rows) in enumerate(
        zip(doc_sizes["bytes"].to_pylist(), doc_sizes["rows"].to_pylist())
    ):
        if n_bytes <= max_bytes and n_rows <= max_rows:
            within_budget[i], max_bytes, max_rows = (
                True,
                max_bytes - n_bytes,
                max_rows - n_rows,
            )
    selected_labels = docs.sparkSession.createDataFrame(
        doc_sizes.filter(within_budget).select(["doc_id", "draw", "label"])
    )
    return texts.join(F.broadcast(selected_labels), "doc_id").select(
        "draw", "text", "label"
    )
