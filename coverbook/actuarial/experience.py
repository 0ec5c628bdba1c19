"""Experience studies: claim frequency per exposure year and policy persistency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_date,
    product,
    sequence,
    when,
    year,
)

from coverbook.functions.money import INSTALLMENT_DAYS, total
from coverbook.operators.joins import lookup_join, union_all
from coverbook.operators.running import rows_through_current
from coverbook.staging.rules import clean_rows

ENDED_STATUSES = ("Lapsed", "Surrendered", "Cancelled")
_DAYS_PER_1000_YEARS = 365_250.0


def compute_claim_experience(
    current_policies: DataFrame,
    clean_payments: DataFrame,
    current_claims: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate exposure days and clean claims by product and calendar year.

    Exposure runs from the issue date to the paid-through date or the day before ``as_of``, whichever is earlier.
    """
    paid_through = date_add("last_payment_date", INSTALLMENT_DAYS - 1)
    coverage_end = least(paid_through, lit(as_of - timedelta(days=1)))
    coverage = (
        current_policies.join(_get_last_payment_dates(clean_payments), "policy_id")
        .select("policy_id", "product", "issue_date", coverage_end.alias("last_day"))
        .filter(col("issue_date") <= col("last_day"))
    )

    year_start = make_date("calendar_year", lit(1), lit(1))
    year_end = make_date("calendar_year", lit(12), lit(31))
    exposure_days = (
        datediff(least("last_day", year_end), greatest("issue_date", year_start)) + 1
    )
    years = explode(sequence(year("issue_date"), year("last_day")))
    exposure = coverage.withColumn("calendar_year", years).select(
        "product", "calendar_year", exposure_days.alias("days")
    )
    covered_claims = (
        lookup_join(clean_rows(current_claims), coverage, ["policy_id"], "inner")
        .filter(col("loss_date").between(col("issue_date"), col("last_day")))
        .select("product", year("loss_date").alias("calendar_year"), "paid_amount")
    )
    return (
        union_all([exposure, covered_claims])
        .groupBy("product", "calendar_year")
        .agg(
            count("days").alias("n_policies"),
            F.sum("days").alias("exposure_days"),
            count("paid_amount").alias("n_claims"),
            total("paid_amount").alias("total_claims"),
        )
        .withColumn(
            "claims_per_1000_years",
            col("n_claims") * _DAYS_PER_1000_YEARS / col("exposure_days"),
        )
    )


def compute_policy_durations(
    current_policies: DataFrame, clean_payments: DataFrame, as_of: date
) -> DataFrame:
    """Return policies issued before ``as_of``, with an ``ended`` flag and a ``duration`` in 30-day periods.

    A terminated policy's duration ends at its last payment. All others are censored on the day before ``as_of``.
    """
    has_ended = coalesce(col("status").isin(*ENDED_STATUSES), lit(False))
    end_date = when(has_ended, greatest("last_payment_date", "issue_date")).otherwise(
        as_of - timedelta(days=1)
    )
    return (
        current_policies.filter(col("issue_date") < as_of)
        .join(
            _get_last_payment_dates(clean_payments.filter(col("payment_date") < as_of)),
            "policy_id",
            "left",
        )
        .withColumn("ended", has_ended)
        .withColumn(
            "duration",
            floor(datediff(end_date, "issue_date") / INSTALLMENT_DAYS).cast("int"),
        )
    )


def persistency_curve(durations: DataFrame) -> DataFrame:
    """Compute each product's Kaplan-Meier survival curve from the output of ``compute_policy_durations``."""
    has_ended = col("ended")
    exits = durations.groupBy("product", "duration").agg(
        count_if(has_ended).alias("n_ended"), count_if(~has_ended).alias("n_censored")
    )
    window = Window.partitionBy("product")
    at_risk = F.sum(col("n_ended") + col("n_censored")).over(
        rows_through_current(window.orderBy(desc("duration")))
    )
    survival = product(1 - col("n_ended") / col("n_at_risk")).over(
        rows_through_current(window.orderBy("duration"))
    )
    risk_table = exits.select(
        "product", "duration", at_risk.alias("n_at_risk"), "n_ended", "n_censored"
    )
    return risk_table.withColumn("survival", survival)


def _get_last_payment_dates(clean_payments: DataFrame) -> DataFrame:
    return clean_payments.groupBy("policy_id").agg(
        F.max("payment_date").alias("last_payment_date")
    )
