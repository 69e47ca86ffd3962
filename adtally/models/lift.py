"""Estimate each creator's effect on ROAS, controlling for accounts and co-creators.

A *unit* is an ad under one account and one pair of tags, and ``y = ln(1 + roas)`` is its outcome. The
model is a ridge regression: ``y`` is the overall mean, plus the account's effect, plus the mean effect
of the unit's creators. Units with the same account and tags form a *cell*, and only the cells' counts
and sums are needed.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.sums import sum_columns, sum_columns_or_zero
from adtally.operators.creators import Roster
from adtally.workspace import cached, checkpoint_dataframe

RELATIVE_TOLERANCE = 1e-11

TERMS_SQL = "collect_list(if(place IS NULL, NULL, struct(place, share))) AS terms"

# Explodes a cell into one row per creator with their attribution share; an untagged cell yields no rows.
CREATOR_SHARES_SQL = """inline(CASE WHEN creator_2 IS NOT NULL THEN array(struct(creator_1 AS creator, 0.5D AS share),
                                                          struct(creator_2 AS creator, 0.5D AS share))
                        WHEN creator_1 IS NOT NULL THEN array(struct(creator_1 AS creator, 1D AS share)) END)"""


def estimate_creator_effects(
    ad_days: DataFrame, roster: Roster, penalty: float = 5.0, max_iterations: int = 500
) -> DataFrame:
    """Return each creator's ``units`` and ``lift``, their multiplicative effect on ``1 + roas``.

    ``penalty`` is the L2 regularization strength, which shrinks creators with few units toward no effect.
    """
    if penalty <= 0:
        raise ValueError(
            f"the effects are only unique with a positive penalty, got {penalty}"
        )
    cell_key = ["account_id", "creator_1", "creator_2"]
    ad_totals = ad_days.groupBy("ad_id", "account_id", "adset_name").agg(
        *sum_columns("spend", "purchase_value")
    )
    cells = checkpoint_dataframe(
        roster.tag(ad_totals)
        .groupBy("ad_id", *cell_key)
        .agg(*sum_columns_or_zero("spend", "purchase_value"))
        .where("spend > 0 AND purchase_value >= 0")
        .groupBy(*cell_key)
        .agg(
            F.expr("count(*) AS units"),
            F.expr("sum(log1p(double(purchase_value) / double(spend))) AS y"),
        )
    )
    creator_units = (
        cells.selectExpr("units", CREATOR_SHARES_SQL)
        .groupBy("creator")
        .agg(*sum_columns("units"))
    )
    creators = sorted(row.creator for row in creator_units.collect())
    if not creators:
        return creator_units.withColumn("lift", F.lit(1.0))

    def build_creator_df(**columns: np.ndarray) -> DataFrame:
        return cells.sparkSession.createDataFrame(
            pa.table({"creator": creators, **columns})
        )

    mean = cells.agg(F.expr("sum(y) / sum(units)")).first()[0]
    centred = cells.withColumn("y", F.col("y") - F.col("units") * mean)
    with cached(
        _build_normal_equations(
            centred, build_creator_df(place=np.arange(len(creators))), penalty
        )
    ) as equations:
        effects = _solve_conjugate_gradient(
            equations, len(creators), penalty, max_iterations
        )
    return creator_units.join(build_creator_df(lift=np.exp(effects)), "creator")


def _build_normal_equations(
    cells: DataFrame, creator_indices: DataFrame, penalty: float
) -> DataFrame:
    """Build the creators' normal equations as rows of a sparse vector ``terms``, a ``weight`` and a ``target``.

    Each row adds ``weight`` times the outer product of its vector to the matrix, and ``target`` times the vector
    to the right-hand side. Each team of creators has a row. A unit has only one account, so the account effects can
    be eliminated in closed form, which gives each account a row with a negative weight.
    """
    team_shares = (
        cells.groupBy("creator_1", "creator_2")
        .agg(*sum_columns("units", "y"))
        .selectExpr("*", CREATOR_SHARES_SQL)
    )
    teams = (
        team_shares.join(creator_indices, "creator")
        .groupBy("creator_1", "creator_2", "units", "y")
        .agg(F.expr(TERMS_SQL))
    )

    by_account_creator = cells.selectExpr(
        "account_id", "units", CREATOR_SHARES_SQL
    ).groupBy("account_id", "creator")
    account_shares = by_account_creator.agg(F.expr("sum(units * share) AS share")).join(
        creator_indices, "creator"
    )
    accounts = account_shares.unionByName(
        cells.select("account_id", "units", "y"), allowMissingColumns=True
    )
    accounts = accounts.groupBy("account_id").agg(
        F.expr(TERMS_SQL), *sum_columns("units", "y")
    )
    weight = -1 / (F.col("units") + penalty)
    return teams.selectExpr("terms", "double(units) AS weight", "y AS target").union(
        accounts.select("terms", weight, weight * F.col("y"))
    )


def _solve_conjugate_gradient(
    equations: DataFrame, num_creators: int, penalty: float, max_iterations: int
) -> np.ndarray:
    """Solve the normal equations with the Jacobi-preconditioned conjugate gradient method.

    The matrix stays distributed; the driver only holds vectors with one element per creator.
    """

    def sum_by_creator(factor: Column, term_sql: str = "factor * share") -> np.ndarray:
        exploded = equations.select("terms", factor.alias("factor")).selectExpr(
            "factor", "inline(terms)"
        )
        totals = dict(
            exploded.groupBy("place").agg(F.expr(f"sum({term_sql})")).collect()
        )
        return np.array([totals[index] for index in range(num_creators)])

    def matvec(vector: np.ndarray) -> np.ndarray:
        vector_col = F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")
        dot_product = F.aggregate(
            "terms",
            F.lit(0.0),
            lambda acc, term: acc + term["share"] * vector_col[term["place"]],
        )
        return penalty * vector + sum_by_creator(F.col("weight") * dot_product)

    diagonal = penalty + sum_by_creator(F.col("weight"), "factor * share * share")
    effects = np.zeros(num_creators)
    residual = sum_by_creator(F.col("target"))
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(max_iterations):
        if error <= initial_error * RELATIVE_TOLERANCE**2:
            return effects
        matrix_direction = matvec(direction)
        step_size = error / (direction @ matrix_direction)
        effects = effects + step_size * direction
        residual = residual - step_size * matrix_direction
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    raise ArithmeticError(
        f"the creators' effects did not converge in {max_iterations} iterations"
    )
