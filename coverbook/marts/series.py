"""Cash flow time series.

Every window runs over daily, monthly or yearly aggregates, so partition size depends on the date range rather than
the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    lit,
    month,
    year,
)

from coverbook.functions.dates import month_start
from coverbook.functions.money import loss_ratio
from coverbook.marts.flows import AMOUNT_COLUMNS, CashFlows, sums
from coverbook.operators.joins import drop_null_rows
from coverbook.operators.months import fill_missing_months
from coverbook.operators.running import rows_through_current
from coverbook.tables import TOTAL

_DAYS_PER_POLICY_YEAR = 365


def policy_ledger(flows: CashFlows) -> DataFrame:
    """Compute daily premiums and claims per policy, with running totals and a running balance."""
    group_keys = ["policy_id", "entry_date"]
    daily = (
        drop_null_rows(flows.rows(), *group_keys)
        .groupBy(*group_keys)
        .agg(*sums(*AMOUNT_COLUMNS))
    )
    window = rows_through_current(Window.partitionBy("policy_id").orderBy("entry_date"))
    running = daily.withColumns(
        {
            f"running_{name}": F.sum(name).over(window).cast(TOTAL)
            for name in AMOUNT_COLUMNS
        }
    )
    return running.withColumn(
        "balance", (col("running_premiums") - col("running_claims")).cast(TOTAL)
    )


def rolling_loss_ratio(flows: CashFlows, current_policies: DataFrame) -> DataFrame:
    """Compute trailing 12-month totals and loss ratio per product, filling gaps between its first and last month."""
    monthly = (
        drop_null_rows(flows.rows(), "policy_id", "entry_date")
        .groupBy("policy_id", month_start("entry_date").alias("month"))
        .agg(*sums(*AMOUNT_COLUMNS))
        .join(current_policies.select("policy_id", "product"), "policy_id")
        .groupBy("product", "month")
        .agg(*sums(*AMOUNT_COLUMNS))
    )
    month_index = year("month") * 12 + month("month")
    window_12m = (
        Window.partitionBy("product")
        .orderBy(month_index)
        .rangeBetween(-11, Window.currentRow)
    )
    return (
        fill_missing_months(monthly, "product", AMOUNT_COLUMNS)
        .withColumns(
            {
                f"{name}_12m": F.sum(name).over(window_12m).cast(TOTAL)
                for name in AMOUNT_COLUMNS
            }
        )
        .withColumn("loss_ratio_12m", loss_ratio("claims_12m", "premiums_12m"))
    )


def cohort_loss_ratio(flows: CashFlows, current_policies: DataFrame) -> DataFrame:
    """Compute premiums, claims and cumulative loss ratio by issue year and policy year.

    Cash flows dated before the issue date are assigned to policy year 1.
    """
    issue_dates = drop_null_rows(current_policies, "issue_date").select(
        "policy_id", "issue_date"
    )
    days_since_issue = greatest(datediff("entry_date", "issue_date"), lit(0))
    policy_year = (floor(days_since_issue / _DAYS_PER_POLICY_YEAR) + 1).cast("int")
    cohorts = (
        flows.dated_rows_with(issue_dates)
        .groupBy(
            year("issue_date").alias("issue_year"),
            policy_year.alias("policy_year"),
            "policy_id",
        )
        .agg(count("n_payments").alias("n_payments"), *sums(*AMOUNT_COLUMNS))
        .groupBy("issue_year", "policy_year")
        .agg(
            count_if(col("n_payments") > 0).alias("n_paying_policies"),
            *sums(*AMOUNT_COLUMNS),
        )
    )
    window = rows_through_current(
        Window.partitionBy("issue_year").orderBy("policy_year")
    )
    cumulative = cohorts.withColumns(
        {f"{name}_so_far": F.sum(name).over(window) for name in AMOUNT_COLUMNS}
    )
    ratio = loss_ratio("claims_so_far", "premiums_so_far")
    return cumulative.select(*cohorts.columns, ratio.alias("cumulative_loss_ratio"))
