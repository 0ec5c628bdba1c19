"""Multiplicative state and product factors, fitted by the method of marginal totals (Bailey, 1963).

Given the product factors, each state factor is fixed by the constraint that the state's fitted claims equal its actual
claims. The per-product residuals are then the gradient of a convex function, so the product factors are solved with
L-BFGS. This takes tens of passes over the cells, even on sparse claims where alternating updates would take thousands.
"""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from coverbook.functions.money import total
from coverbook.marts.rankings import filter_paying_policies
from coverbook.operators.joins import drop_null_rows
from coverbook.session import create_local_df
from coverbook.storage.scratch import pin

TOLERANCE = 5e-4
"""A product has converged once its fitted claims match actual claims within this relative tolerance or half a cent."""

_HALF_A_CENT = 0.005
_MAX_PASSES = 1000
_LBFGS_HISTORY_SIZE = 20
_MAX_STEP_SIZE = 3.0


class ConvergenceError(Exception):
    """Raised when the factors fail to converge."""


def fit_loss_ratio_relativities(policy_mart_df: DataFrame) -> DataFrame:
    """Return premiums, claims, both factors and fitted claims for each (state, product) pair.

    State factors are normalized to a premium-weighted mean of 1, so a product factor can be interpreted as that
    product's loss ratio.
    """
    cells_df = pin(
        drop_null_rows(filter_paying_policies(policy_mart_df), "state", "product")
        .groupBy("state", "product")
        .agg(
            total("total_premiums").alias("premiums"),
            total("total_claims").alias("claims"),
        )
    )
    totals_df = cells_df.groupBy("product").agg(
        *[F.sum(name).cast("double").alias(name) for name in ("premiums", "claims")]
    )
    rows_with_claims = sorted(totals_df.filter("claims > 0").collect())
    products = [row.product for row in rows_with_claims]
    premiums, claims = (
        np.array([row[name] for row in rows_with_claims])
        for name in ("premiums", "claims")
    )

    def predict_claims(log_factors: np.ndarray) -> np.ndarray:
        sums = dict(
            _with_fitted_factors(cells_df, products, log_factors)
            .groupBy("product")
            .sum("fitted_claims")
            .collect()
        )
        return np.array([sums[product] for product in products])

    fitted_df = _with_fitted_factors(
        cells_df,
        products,
        _solve_product_factors(predict_claims, claims, np.log(claims / premiums)),
    )
    scale = fitted_df.agg(
        F.sum(col("premiums") * col("state_factor")) / F.sum("premiums")
    ).first()[0]
    state_factor = col("state_factor") / scale
    product_factor = col("product_factor") * scale
    return fitted_df.select(
        *cells_df.columns,
        state_factor.alias("state_factor"),
        product_factor.alias("product_factor"),
        "fitted_claims",
    )


def _with_fitted_factors(
    cells_df: DataFrame, products: list[str], log_factors: np.ndarray
) -> DataFrame:
    """Add product factors (zero for products without claims), state factors and fitted claims.

    State factors are chosen so that each state's fitted claims equal its actual claims.
    """
    factor_rows = [
        {"product": product, "factor": factor}
        for product, factor in zip(products, np.exp(log_factors))
    ]
    state_window = Window.partitionBy("state")
    base_claims = col("premiums") * col("product_factor")
    state_factor = try_divide(
        F.sum("claims").over(state_window), F.sum(base_claims).over(state_window)
    )
    return (
        cells_df.join(
            create_local_df(
                cells_df.sparkSession, factor_rows, "product string, factor double"
            ),
            "product",
            "left",
        )
        .withColumn("product_factor", coalesce("factor", lit(0.0)))
        .withColumn("state_factor", coalesce(state_factor, lit(1.0)))
        .withColumn("fitted_claims", base_claims * col("state_factor"))
    )


def _solve_product_factors(
    predict_claims: Callable[[np.ndarray], np.ndarray],
    claims: np.ndarray,
    log_factors: np.ndarray,
) -> np.ndarray:
    """Solve for the log product factors, iterating from ``log_factors`` until every product is within tolerance."""
    residuals = predict_claims(log_factors) - claims
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = None
    for _ in range(_MAX_PASSES):
        if np.all(np.abs(residuals) <= np.maximum(TOLERANCE * claims, _HALF_A_CENT)):
            return log_factors
        if step is None:
            step = _compute_lbfgs_step(
                residuals, claims + np.maximum(residuals, 0), history
            )
        new_residuals = predict_claims(log_factors + step) - claims
        if new_residuals @ step > -0.5 * residuals @ step:
            # Backtrack: the step significantly overshot the minimum along the search direction.
            step = step / 2
            continue
        if (new_residuals - residuals) @ step > 0:
            history.append((step, new_residuals - residuals))
        log_factors = log_factors + step
        residuals = new_residuals
        step = None
    raise ConvergenceError(f"no balance after {_MAX_PASSES} passes")


def _compute_lbfgs_step(
    gradient: np.ndarray, curvature: np.ndarray, history: deque
) -> np.ndarray:
    """Compute the next step with the L-BFGS two-loop recursion over previous (step, gradient delta) pairs."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    direction = gradient / curvature
    for step, gradient_delta in history:
        direction += step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return -direction * min(1, _MAX_STEP_SIZE / np.abs(direction).max())
