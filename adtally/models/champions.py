"""Predict which ads will be champions at month end from the first days of the month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.champion import DEFAULT_CHAMPION_RULE, ChampionRule
from adtally.functions.sums import to_money, sum_columns
from adtally.workspace import checkpoint_dataframe

PACE_DAYS = 3
DAYS_PER_MONTH = 30


def _build_examples(
    ad_days: DataFrame, early_days: int, rule: ChampionRule
) -> DataFrame:
    """Build one row per month and ad active in the first ``early_days``, with early metrics and the month-end label."""
    early_filter = "FILTER (WHERE is_early)"
    return (
        ad_days.withColumn("is_early", F.expr(f"day(date_start) <= {early_days:d}"))
        .groupBy("month_year", "ad_id")
        .agg(
            *sum_columns("spend", "purchase_value"),
            to_money(f"nvl(sum(spend) {early_filter}, 0)").alias("early_spend"),
            F.expr(
                f"double(nvl(sum(purchase_value) {early_filter}, 0)) AS early_value"
            ),
            F.expr(f"max(day(date_start)) {early_filter} AS last_day"),
            F.expr(
                f"double(nvl(sum(if(day(date_start) > {early_days - PACE_DAYS}, spend, 0)) {early_filter}, 0)) AS recent_spend"
            ),
        )
        .where("last_day IS NOT NULL")
        .withColumn("champion", rule.passes())
        .drop("spend", "purchase_value")
    )


def _build_features(early_days: int, rule: ChampionRule) -> Column:
    """Build the features: clipped log ratios of early metrics to each threshold, and whether the ad is still active."""

    def log_margin(amount: str, threshold: str) -> str:
        return f"least(greatest(ln((greatest({amount}, 0) + 1) / (greatest({threshold}, 0) + 1)), -2D), 1D)"

    spend = "double(early_spend)"
    projected_spend = (
        f"{spend} + recent_spend / {PACE_DAYS} * {DAYS_PER_MONTH - early_days}"
    )
    roas_margin = log_margin("early_value", f"{spend} * {float(rule.min_roas)}")
    projected_margin = log_margin(projected_spend, str(float(rule.min_spend)))
    features = (
        roas_margin,
        projected_margin,
        f"least({roas_margin}, {projected_margin})",
        log_margin(spend, str(float(rule.min_spend))),
        f"double(last_day = {early_days})",
    )
    return array_to_vector(F.expr(f"array({', '.join(features)})"))


def predict_champion_probability(
    ad_days: DataFrame,
    score_from: date,
    early_days: int = 10,
    rule: ChampionRule = DEFAULT_CHAMPION_RULE,
) -> DataFrame:
    """Train a logistic regression on the months before the month of ``score_from``, and score the remaining months.

    ``probability`` uses only the first ``early_days`` days of a scored month, while ``champion`` is the
    actual month-end outcome. If the training set lacks either class, every ad gets the Laplace-smoothed
    champion rate of the training set.
    """
    examples = checkpoint_dataframe(
        _build_examples(ad_days, early_days, rule)
    ).withColumn("features", _build_features(early_days, rule))
    is_training = F.expr(f"month_year < '{score_from:%Y-%m}'")
    training = examples.where(is_training)
    scored = examples.where(~is_training)

    num_examples, num_champions = training.agg(
        F.count("*"), F.count_if("champion")
    ).first()
    if 0 < num_champions < num_examples:
        estimator = LogisticRegression(
            regParam=1 / num_examples, tol=1e-4, maxBlockSizeInMB=1.0
        )
        model = estimator.fit(
            training.selectExpr("features", "double(champion) AS label")
        )
        scored = model.transform(scored).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = scored.withColumn(
            "probability", F.lit((num_champions + 1) / (num_examples + 2))
        )
    return scored.select(
        "month_year", "ad_id", "early_spend", "probability", "champion"
    )
