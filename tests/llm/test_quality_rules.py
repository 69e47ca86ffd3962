"""Tests for text statistics, the exact binomial test and threshold calibration. The low-quality texts are synthetic."""

import math
import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.llm import queries, statements
from adtally.llm.quality_rules import (
    NUM_THRESHOLD_STEPS,
    QualityRule,
    binomial_tail,
    calibrate_thresholds,
    apply_quality_rules,
    filter_by_quality,
    compute_text_stats,
)
from adtally.llm.tables import read_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_text,
    run_statement,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SIGNAL_RULES = [QualityRule("high", "signal", lenient=1.1, strict=0.8)]


def reference_binomial_cdf(successes, trials, rate):
    rate = Fraction(rate).limit_denominator(1000)
    return float(
        sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(successes + 1)
        )
    )


def make_labeled_signals(spark, rows):
    """Build the signal and label DataFrames from (stratum, signal, label) tuples."""
    schema = {
        "doc_id": pa.int64(),
        "lang": pa.string(),
        "signal": pa.float64(),
        "label": pa.int32(),
    }
    signals_df = table(
        spark, schema, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    return signals_df.withColumn("base_failed", F.lit(False)).drop(
        "label"
    ), signals_df.select("doc_id", "label")


def test_text_stats_match_reference_sql_on_edge_cases_and_repetitive_texts(
    spark, tmp_path
):
    rng = random.Random(1)
    noise = ["".join(rng.choices("ab  \n|é", k=rng.randrange(200))) for _ in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        *(generate_text(seed, seed, 4) for seed in range(60)),
        generate_text(0, 30_000, 40),
    ]
    docs_df = documents(spark, texts)
    docs_df.toPandas().to_parquet(tmp_path / "documents.parquet")
    stats_df = compute_text_stats(
        with_conflicting_columns(docs_df, "words", "n_words", "hashes"), "doc_id"
    ).select(*BASE_COLUMNS)
    assert_same_rows(
        stats_df.collect(), run_statement(tmp_path, statements.BASE_RULE_COUNTS_SQL)
    )


def test_base_rules_at_boundary_values(spark):
    def make_filler(num_words):
        return " ".join(f"w{i}" for i in range(num_words))

    texts = [
        make_filler(9),
        make_filler(10),
        *(f"a b c d e {make_filler(num_words)} a b c d e" for num_words in (40, 39)),
        "go go 42",
    ]
    stats_df = compute_text_stats(documents(spark, texts), "doc_id")
    assert values(
        stats_df, "doc_id", "n_repeat_words", "n_stutters", "base_failed"
    ) == [
        (0, 0, 0, True),
        (1, 0, 0, False),
        (2, 10, 0, False),
        (3, 10, 0, True),
        (4, 0, 1, True),
    ]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 59), (1, 21), (20, 500), (21, 500), (330, 7_500)]
    cases_df = table(
        spark,
        {"k": pa.int64(), "n": pa.int64()},
        [*cases, (0, 0), (5, 100), (49_985_000, 10**9)],
    )
    tails = {
        (k, n): tail
        for k, n, tail in cases_df.select(
            "*", binomial_tail(F.col("k"), F.col("n"), 0.05)
        ).collect()
    }
    assert [tails[case] for case in cases] == pytest.approx(
        [reference_binomial_cdf(*case, 0.05) for case in cases], rel=1e-9
    )
    assert tails[0, 0] == tails[5, 100] == 1
    assert tails[49_985_000, 10**9] == pytest.approx(
        math.erfc(15_000 / math.sqrt(2 * 47_500_000)) / 2, rel=1e-3
    )


def test_calibrates_each_stratum_from_its_own_labels(spark):
    rng = random.Random(2)
    good_signals = {
        "many": [rng.random() for _ in range(900)],
        None: [rng.random() for _ in range(300)],
        "few": [0.5] * 20,
    }
    rows = [
        (stratum, signal, 1)
        for stratum, signals in good_signals.items()
        for signal in signals
    ]
    signals_df, labels_df = make_labeled_signals(
        spark,
        [
            *rows,
            *(
                (stratum, 0.85 + i / 1000, 0)
                for stratum in good_signals
                for i in range(400)
            ),
        ],
    )
    calibration_df = calibrate_thresholds(
        signals_df.union(signals_df),
        labels_df.union(labels_df),
        "lang",
        rules=SIGNAL_RULES,
    )

    thresholds = [
        1.1 * (0.8 / 1.1) ** (step / (NUM_THRESHOLD_STEPS - 1))
        for step in range(NUM_THRESHOLD_STEPS)
    ]
    for row in calibration_df.collect():
        false_rejections = [
            sum(signal > threshold for signal in good_signals[row.stratum])
            for threshold in thresholds
        ]
        certified_thresholds = [
            threshold
            for threshold, k in zip(thresholds, false_rejections)
            if reference_binomial_cdf(k, row.n_good, 0.05) <= 0.05 / 3
        ]
        assert (row.n_good, row.certified_step) == (
            len(good_signals[row.stratum]),
            len(certified_thresholds),
        )
        assert row.cutoffs.high in (certified_thresholds or [None])

    held_out_df, _ = make_labeled_signals(
        spark, [(stratum, 2.0, 0) for stratum in (*good_signals, "unseen")]
    )
    actual = values(
        apply_quality_rules(held_out_df, calibration_df, "lang", SIGNAL_RULES),
        "lang",
        "kept",
    )
    assert actual == [(None, False), ("few", True), ("many", False), ("unseen", True)]


def test_false_rejection_bound_holds_in_all_strata_with_mostly_negative_labels(spark):
    labels_df = spark.range(60 * 2400).selectExpr(
        "id AS doc_id", "id % 60 AS lang", "int(id < 60 * 400) AS label"
    )
    signals_df = labels_df.selectExpr(
        "doc_id",
        "lang",
        "pmod(xxhash64(doc_id), 1e6) / 1e6 AS signal",
        "false AS base_failed",
    )
    calibration_df = calibrate_thresholds(
        signals_df, labels_df, "lang", max_false_rejection=0.1, rules=SIGNAL_RULES
    )
    true_risks = values(calibration_df, "1 - cutoffs.high")
    assert len(true_risks) == 60 and 0.01 < min(true_risks) and max(true_risks) <= 0.1


def test_filter_preserves_clean_rows_and_uses_no_python_udfs(spark, capsys):
    clean = [generate_text(seed, 60) for seed in range(150)]
    junk = [generate_text(seed, 60).replace(" ", " | ") for seed in range(20)]
    texts = [*clean, *junk, clean[0], clean[1], junk[0], None]
    ids = [*range(170), 0, None, None, 171]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=ids), "kept", "stratum", "document", "n_words"
    )
    filtered_df = filter_by_quality(
        docs_df,
        labels(
            spark,
            [*((doc_id, int(doc_id < 150)) for doc_id in range(160)), (160, None)],
        ),
    )
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        None,
        0,
        *range(150),
    ]
    filtered_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_query_matches_reference_sql_and_separates_documents_by_quality(
    spark, data_dirs
):
    result_df = queries.quality_filter_results(spark, data_dirs["sf0.01"])
    assert_same_rows(
        result_df.select(*BASE_COLUMNS).collect(),
        run_statement(data_dirs["sf0.01"], statements.BASE_RULE_COUNTS_SQL),
    )
    base_passed_df = result_df.where("NOT base_failed").join(
        read_labels(spark, data_dirs["sf0.01"], "quality"), "doc_id"
    )
    retention_by_label = dict(
        base_passed_df.groupBy("label").agg(F.expr("avg(int(kept))")).collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.5
