"""Predict an ad-day's matured revenue, once its late-arriving purchases have been reported."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import fetch_lag_days
from adtally.operators.arrivals import KEY_HASH, with_key_hash
from adtally.schemas import AD_KEY, ARRIVAL_SCHEMA
from adtally.workspace import checkpoint_dataframe

# The early metrics that revenue can be extrapolated from, in priority order, each with the default factor
# to use when it has no training data.
BASES = {"purchase_value": 1.0, "purchases": 0.0, "spend": 0.0}


def _build_examples(ad_rows: DataFrame, early_lag: int, mature_lag: int) -> DataFrame:
    """Build one row per ad-day fetched at ``early_lag``, with its first positive base metric and its matured value."""

    def latest_at_lag(lag: int, value_sql: str) -> str:
        return f"max_by({value_sql}, if(lag = {lag:d}, struct({', '.join(ARRIVAL_SCHEMA)}), NULL))"

    fetches = ad_rows.withColumn("lag", fetch_lag_days()).where(
        f"lag IN ({early_lag:d}, {mature_lag:d})"
    )
    snapshot_pairs = (
        with_key_hash(fetches, AD_KEY)
        .groupBy(KEY_HASH, *AD_KEY)
        .agg(
            F.expr(latest_at_lag(early_lag, f"struct({', '.join(BASES)})")).alias(
                "early"
            ),
            F.expr(latest_at_lag(mature_lag, "purchase_value")).alias("matured_value"),
        )
    )
    when_clauses = " ".join(
        f"WHEN early.{name} > 0 THEN ('{name}' AS kind, double(early.{name}) AS size)"
        for name in BASES
    )
    return snapshot_pairs.where("early IS NOT NULL").selectExpr(
        *AD_KEY,
        "early.purchase_value AS early_value",
        "matured_value",
        f"CASE {when_clauses} END AS base",
    )


def estimate_matured_revenue(
    ad_rows: DataFrame, train_before: date, early_lag: int = 1, mature_lag: int = 7
) -> DataFrame:
    """Estimate an ad-day's revenue after ``mature_lag`` days from the snapshot fetched after ``early_lag`` days.

    Like the development factors of claims reserving, each factor is the ratio of matured revenue to an
    early metric over all training days: early revenue if positive, falling back to purchases, then spend.
    Training uses the days before ``train_before``. Scoring starts ``mature_lag`` days later to prevent
    data leakage from future fetches.
    """
    examples = checkpoint_dataframe(_build_examples(ad_rows, early_lag, mature_lag))
    training = examples.where(
        f"date_start < DATE'{train_before}' AND matured_value IS NOT NULL AND base IS NOT NULL"
    )
    fitted_factors = training.groupBy("base.kind").agg(
        F.expr("double(sum(matured_value)) / sum(base.size)")
    )
    factors = {**BASES, **dict(fitted_factors.collect())}

    factor = F.map_from_arrays(F.lit(list(factors)), F.lit(list(factors.values())))[
        F.col("base.kind")
    ]
    predicted = F.coalesce(
        F.col("base.size") * factor, F.expr("double(early_value)")
    ).alias("predicted_value")
    scored = examples.where(
        f"date_start >= DATE'{train_before + timedelta(days=mature_lag)}'"
    )
    return scored.select(*AD_KEY, "early_value", predicted, "matured_value")
