"""Present value of in-force policies, projected from the book's own lapse and claim experience.

Policies with the same product and duration share a projection, so it is computed once per cohort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, product, sequence, when

from coverbook.functions.money import INSTALLMENT_DAYS
from coverbook.marts.rankings import filter_paying_policies
from coverbook.operators.joins import lookup_join
from coverbook.operators.running import rows_through_current


def inforce_valuation(
    durations: DataFrame,
    curve: DataFrame,
    policy_mart: DataFrame,
    periods: int,
    interest_rate: float,
) -> DataFrame:
    """Compute expected remaining 30-day periods and premium and claim present values per paying in-force policy.

    ``curve`` is the persistency curve of ``durations``. Projected claims are premiums times the product's loss ratio
    in ``policy_mart``, or null if it has no loss ratio. ``interest_rate`` is the annual discount rate.
    """
    if periods < 1:
        raise ValueError("a projection needs at least one period")
    in_force = durations.filter(
        (col("status") == "Inforce") & (col("annual_premium") > 0)
    )
    loss_ratio = F.sum("total_claims").cast("double") / F.sum("total_premiums").cast(
        "double"
    )
    loss_ratios = (
        filter_paying_policies(policy_mart)
        .groupBy("product")
        .agg(loss_ratio.alias("claims_share"))
    )
    cohorts = lookup_join(
        _compute_annuity_factors(curve, periods, interest_rate),
        loss_ratios,
        ["product"],
        nulls_match=True,
    )
    pv_premiums = col("annuity") * col("annual_premium") / 12
    return lookup_join(
        in_force, cohorts, ["product", "duration"], "inner", nulls_match=True
    ).select(
        *("policy_id", "product", "duration", "expected_periods"),
        pv_premiums.alias("pv_premiums"),
        (pv_premiums * col("claims_share")).alias("pv_claims"),
    )


def _compute_annuity_factors(
    curve: DataFrame, periods: int, interest_rate: float
) -> DataFrame:
    """Compute ``expected_periods`` and ``annuity`` (present value of one unit per period) by product and duration.

    Lapse rates come from the curve at each duration. Beyond the end of the curve, the product's average rate is used.
    """
    tail_rates = curve.groupBy("product").agg(
        F.max("duration").alias("last_known"),
        (F.sum("n_ended") / F.sum("n_at_risk")).alias("average_rate"),
    )
    lapse_rates = curve.selectExpr(
        "product", "duration AS reached", "n_ended / n_at_risk AS rate"
    )
    projection = (
        lookup_join(
            curve.filter("n_censored > 0").select("product", "duration"),
            tail_rates,
            ["product"],
            nulls_match=True,
        )
        .withColumn("period", explode(sequence(lit(1), lit(periods))))
        .withColumn("reached", col("duration") + col("period"))
    )
    lapse_rate = coalesce(
        "rate", when(col("reached") > col("last_known"), col("average_rate")), lit(0.0)
    )
    survival = product(1 - lapse_rate).over(
        rows_through_current(
            Window.partitionBy("product", "duration").orderBy("period")
        )
    )
    discount = F.pow(1.0 + interest_rate, -col("period") * INSTALLMENT_DAYS / 365)
    return (
        lookup_join(projection, lapse_rates, ["product", "reached"], nulls_match=True)
        .withColumn("surviving", survival)
        .groupBy("product", "duration")
        .agg(
            F.sum("surviving").alias("expected_periods"),
            F.sum(col("surviving") * discount).alias("annuity"),
        )
    )
