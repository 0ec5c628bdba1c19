"""Claims development triangle and reserves for incurred but not reported (IBNR) claims.

Claims are aggregated into triangle cells first, so downstream row counts depend only on the number of quarters.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from coverbook.functions.dates import quarter_number
from coverbook.functions.money import coalesce_zero, total
from coverbook.operators.copies import weighted_amount, weighted_count
from coverbook.operators.running import rows_before_current, rows_through_current
from coverbook.tables import TOTAL


def claims_triangle(clean_claims: DataFrame, valuation_date: date) -> DataFrame:
    """Aggregate claims reported as of the valuation date by loss quarter and lag, zero-filling empty cells."""
    reported = clean_claims.filter(
        col("reported_date").between(col("loss_date"), lit(valuation_date))
    )
    lag = quarter_number("reported_date") - quarter_number("loss_date")
    cells = reported.groupBy(
        trunc("loss_date", "quarter").alias("loss_quarter"), lag.alias("lag")
    ).agg(
        weighted_count(reported).alias("n_claims"),
        total(weighted_amount(reported, "paid_amount")).alias("paid"),
    )

    max_lag = quarter_number(lit(valuation_date)) - quarter_number("loss_quarter")
    cell = try_element_at("cells", "lag_quarters")
    running_window = rows_through_current(
        Window.partitionBy("loss_quarter").orderBy("lag_quarters")
    )
    return (
        cells.groupBy("loss_quarter")
        .agg(
            map_from_entries(
                collect_list(struct("lag", struct("n_claims", "paid")))
            ).alias("cells")
        )
        .withColumn("lag_quarters", explode(sequence(lit(0), max_lag)))
        .select(
            "loss_quarter",
            "lag_quarters",
            *[coalesce_zero(cell[name]).alias(name) for name in ("n_claims", "paid")],
        )
        .withColumn("cumulative_paid", F.sum("paid").over(running_window).cast(TOTAL))
    )


def compute_chain_ladder_reserves(triangle: DataFrame) -> DataFrame:
    """Estimate ultimate claims and reserves per loss quarter using volume-weighted development factors (no tail)."""
    return (
        _compute_development_factors(triangle)
        .filter(col("loss_quarter").isNotNull())
        .select("loss_quarter", "paid_to_date", "factor_to_ultimate")
        .withColumn("ultimate", col("paid_to_date") * col("factor_to_ultimate"))
        .withColumn("reserve", col("ultimate") - col("paid_to_date"))
    )


def compute_cape_cod_reserves(
    triangle: DataFrame, earned_by_month: DataFrame, valuation_date: date
) -> DataFrame:
    """Compute Cape Cod and chain ladder reserves for each quarter with earned premium or claims.

    The chain ladder multiplies the few claims of an immature quarter by a large factor, and gives a zero reserve if
    there are no claims yet. Cape Cod instead applies an expected loss ratio, estimated from the reported share of all
    quarters, to the unreported share of each quarter's earned premium. Both inputs must end at the valuation date.
    """
    valuation_quarter = trunc(lit(valuation_date), "quarter")
    lag = (quarter_number(valuation_quarter) - quarter_number("month")).alias(
        "lag_quarters"
    )
    factor = coalesce("factor_to_ultimate", lit(1.0))
    paid = coalesce_zero("paid_to_date")
    quarters = (
        earned_by_month.groupBy(lag)
        .agg(total("earned").alias("earned"))
        .join(_compute_development_factors(triangle), "lag_quarters", "full")
        .filter(isnotnull("earned") | isnotnull("loss_quarter"))
        .select(
            add_months(valuation_quarter, -3 * col("lag_quarters")).alias(
                "loss_quarter"
            ),
            coalesce_zero("earned").alias("earned"),
            paid.alias("paid_to_date"),
            (1 / factor).alias("reported_share"),
            (paid * factor - paid).alias("chain_ladder_reserve"),
        )
    )
    global_window = Window.partitionBy()
    used_up_premium = F.sum(col("earned") * col("reported_share")).over(global_window)
    expected_loss_ratio = try_divide(
        F.sum("paid_to_date").over(global_window), used_up_premium
    )
    return quarters.select(
        *quarters.drop("chain_ladder_reserve").columns,
        expected_loss_ratio.alias("expected_loss_ratio"),
        (expected_loss_ratio * col("earned") * (1 - col("reported_share"))).alias(
            "reserve"
        ),
        "chain_ladder_reserve",
    )


def _compute_development_factors(triangle: DataFrame) -> DataFrame:
    """Compute ``factor_to_ultimate`` per lag, with ``loss_quarter`` and ``paid_to_date`` from the latest diagonal.

    Each loss quarter has a different latest lag, so one row per lag can hold both the development factor and the
    diagonal entry, if any. The factor to ultimate is the product of the age-to-age factors of all later lags.
    """
    is_latest = col("lag_quarters") == F.max("lag_quarters").over(
        Window.partitionBy("loss_quarter")
    )
    cum_paid = F.sum("cumulative_paid")
    prior_paid = F.sum(col("cumulative_paid") - col("paid"))
    factors = (
        triangle.withColumn("latest", is_latest)
        .groupBy("lag_quarters")
        .agg(
            coalesce(
                try_divide(cum_paid.cast("double"), prior_paid.cast("double")), lit(1.0)
            ).alias("factor"),
            F.max(when(col("latest"), col("loss_quarter"))).alias("loss_quarter"),
            F.max(when(col("latest"), col("cumulative_paid"))).alias("paid_to_date"),
        )
    )
    cumulative_factor = product("factor").over(
        rows_before_current(Window.orderBy(desc("lag_quarters")))
    )
    return factors.withColumn(
        "factor_to_ultimate", coalesce(cumulative_factor, lit(1.0))
    ).drop("factor")
