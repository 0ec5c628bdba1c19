"""Raw-to-staging transformations shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode_outer,
    get,
    isnull,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    when,
)

from coverbook.functions.text import capitalize_words, upper_case
from coverbook.operators.copies import COPIES_COL, explode_copies
from coverbook.operators.joins import lookup_join
from coverbook.operators.running import rows_through_current
from coverbook.staging.rules import CLAIM_RULES, PAYMENT_RULES, first_violated_rule


def normalize_policies(policies: DataFrame) -> DataFrame:
    """Upper-case the state and capitalize each word of the status. Values are not trimmed or validated."""
    return policies.withColumns(
        {"state": upper_case("state"), "status": capitalize_words("status")}
    )


def stage_policies(policies: DataFrame) -> DataFrame:
    """Normalize policies and drop exact duplicates. A policy ingested at two different times keeps both rows."""
    return normalize_policies(policies).distinct()


def stage_payments(payments: DataFrame) -> DataFrame:
    """Add ``dq_issue`` to every payment. Does not check for unknown policies or duplicates."""
    return payments.withColumn("dq_issue", first_violated_rule(PAYMENT_RULES))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Return the raw payments that pass all rules, using a predicate that is pushed down to the Parquet scan."""
    return payments.filter(
        " AND ".join(f"NOT ({condition})" for condition in PAYMENT_RULES.values())
    )


def stage_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add ``dq_issue`` to every claim, returning one row per matching policy row, or one if the policy is unknown."""
    return explode_copies(stage_weighted_claims(claims, policies))


def stage_weighted_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Like ``stage_claims``, but record the join fan-out as a ``copies`` weight instead of duplicating rows."""
    matched = match_policy_rows(claims, policies)
    return matched.select(
        *claims.columns, first_violated_rule(CLAIM_RULES).alias("dq_issue"), COPIES_COL
    )


def match_policy_rows(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add ``policy_known``, a representative ``issue_date``, and the number of policy rows it represents as ``copies``.

    The claim rules only distinguish policy rows issued on or before the loss date from those issued after it. Each
    claim is therefore matched to the nearest issue date on either side, which caps the fan-out at two rows. The join
    matches one row per policy, and a binary search locates the loss date in that row's sorted issue dates.
    """
    matched = _with_issue_dates(claims, policies)
    dates = col("_dates")
    split_index = col("_passed")
    is_after_loss = col("_later")
    count_through_loss = coalesce(get(dates, split_index - 1)["rows_by_then"], lit(0))
    policy_row_count = when(
        is_after_loss, element_at(dates, -1)["rows_by_then"] - count_through_loss
    ).otherwise(count_through_loss)
    return (
        matched.withColumn("_passed", _count_up_to(dates, col("loss_date")))
        .withColumn(
            "_later", explode_outer(when(dates.isNotNull(), lit([False, True])))
        )
        .select(
            *claims.columns,
            dates.isNotNull().alias("policy_known"),
            get(dates, split_index - 1 + is_after_loss.cast("int"))["issue_date"].alias(
                "issue_date"
            ),
            when(dates.isNull(), 1).otherwise(policy_row_count).alias(COPIES_COL),
        )
        .filter(col(COPIES_COL) > 0)
    )


def _with_issue_dates(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Join each claim to its policy's ``_dates``. Null policy ids never match and are salted to avoid skew."""
    is_null_key = isnull("policy_id")
    salted_claims = claims.withColumn(
        "_scatter", when(is_null_key, F.hash("loss_date", "paid_amount"))
    )
    issue_dates = _collect_issue_dates(policies).withColumn(
        "_scatter", when(is_null_key, 0)
    )
    # Exclude null keys in the join rather than before it, so a query that also reads the policies stages them once.
    return lookup_join(
        salted_claims,
        issue_dates,
        ["policy_id", "_scatter"],
        nulls_match=True,
        provided=~is_null_key,
    )


def _collect_issue_dates(policies: DataFrame) -> DataFrame:
    """Collect each policy's distinct issue dates and cumulative row counts into a sorted array, nulls first.

    The array size is bounded by the number of calendar days, regardless of how many rows the policy has.
    """
    running_window = rows_through_current(
        Window.partitionBy("policy_id").orderBy(asc_nulls_first("issue_date"))
    )
    counts = policies.groupBy("policy_id", "issue_date").count()
    cumulative_counts = counts.withColumn(
        "rows_by_then", F.sum("count").over(running_window)
    )
    entry = struct("issue_date", "rows_by_then")
    return cumulative_counts.groupBy("policy_id").agg(
        sort_array(collect_list(entry)).alias("_dates")
    )


def _count_up_to(dates: Column, cutoff_date: Column) -> Column:
    """Count the sorted dates on or before ``cutoff_date`` by binary search, including any that compare as null."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.pow(2, exponent).cast("int")
        overshoots = (candidate > array_size(dates)) | (
            cutoff_date < get(dates, candidate - 1)["issue_date"]
        )
        return when(overshoots, count).otherwise(candidate)

    return aggregate(
        sequence(ceil(log2(array_size(dates))), lit(0)), lit(0), search_step
    )
