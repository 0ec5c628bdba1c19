"""Predefined mart queries. Queries that persist a table write to ``target``, or to a new warehouse by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from coverbook import tables
from coverbook.book import Book
from coverbook.marts import build, rankings, rollups, series
from coverbook.storage.warehouse import Warehouse


def mart_policy_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write clean premiums, clean claims and loss ratio for every staged policy row."""
    return Warehouse.at(spark, target).replace(
        tables.POLICY_MART, Book.open(spark, data_dir).policy_mart
    )


def mart_monthly_trends(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write clean premiums, clean claims and loss ratio per calendar month."""
    mart = Warehouse.at(spark, target).replace(
        tables.MONTHLY_MART, Book.open(spark, data_dir).monthly_mart
    )
    return mart.orderBy(asc_nulls_last("month"))


def deduplicated_policy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy mart built from deduplicated policies, payments and claims."""
    return Book.open(spark, data_dir).deduplicated_mart


def top_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 policy mart rows with the highest loss ratio."""
    return rankings.top_loss_ratio(Book.as_built(spark, data_dir).policy_mart)


def top_loss_ratio_paying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 rows by loss ratio among policies that have paid premiums."""
    return rankings.top_loss_ratio_paying(Book.as_built(spark, data_dir).policy_mart)


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 12 rows of the monthly mart."""
    return rankings.latest_months(Book.as_built(spark, data_dir).monthly_mart)


def top_policies_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 policies by loss ratio for each state and product."""
    book = Book.open(spark, data_dir)
    return rankings.rank_top_policies_per_segment(
        build.with_totals(book.current_policies, book.policy_totals)
    )


def loss_ratio_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the policy mart by state, product and status, including all subtotals."""
    return rollups.loss_ratio_by_segment(Book.as_built(spark, data_dir).policy_mart)


def policyholder_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage, premiums, claims and loss ratio for each current policyholder."""
    book = Book.open(spark, data_dir)
    return rollups.compute_policyholder_performance(
        build.with_totals(book.current_policies, book.policy_totals)
    )


def rolling_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per product with a trailing 12-month loss ratio."""
    book = Book.open(spark, data_dir)
    return series.rolling_loss_ratio(book.cash_flows, book.current_policies)


def cohort_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premiums, claims and cumulative loss ratio by issue year and policy year."""
    book = Book.open(spark, data_dir)
    return series.cohort_loss_ratio(book.cash_flows, book.current_policies)


def policy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily premiums and claims per policy, with a running balance."""
    return series.policy_ledger(Book.open(spark, data_dir).cash_flows)
