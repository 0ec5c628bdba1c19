"""Standard reports, computed only from a warehouse's stored staging tables and marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from coverbook import tables
from coverbook.marts import rankings
from coverbook.quality import issues
from coverbook.quality.profile import row_counts
from coverbook.session import create_local_df, run_concurrently
from coverbook.storage.warehouse import Warehouse

_RANKING_COLUMNS = (
    "policy_id AS subject",
    "total_premiums AS premiums",
    "total_claims AS claims",
    "loss_ratio",
)

# Select expressions that map each report to the overview schema.
_OVERVIEW_COLUMNS = {
    "row_counts": ("table_name AS subject", "n"),
    "dq_summary": ("dataset AS subject", "dq_issue", "n"),
    "top_loss_ratio": _RANKING_COLUMNS,
    "top_loss_ratio_paying": _RANKING_COLUMNS,
    "latest_months": ("string(month) AS subject", "premiums", "claims", "loss_ratio"),
    "recent_flagged_payments": (
        "policy_id AS subject",
        "dq_issue",
        "amount AS premiums",
    ),
    "recent_flagged_claims": (
        "claim_id AS subject",
        "dq_issue",
        "paid_amount AS claims",
    ),
}
_OVERVIEW_SCHEMA = (
    "report string, place int, subject string, dq_issue string, n bigint, "
    "premiums decimal(28,2), claims decimal(28,2), loss_ratio decimal(18,4)"
)


def standard_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the reports by name, each with its own sort order and columns. Raises if the warehouse isn't built."""
    table_dfs = {
        table: warehouse.require(table)
        for table in (*tables.STAGING_LAYER, *tables.MART_LAYER)
    }
    payments = table_dfs[tables.STG_PAYMENTS]
    claims = table_dfs[tables.STG_CLAIMS]
    return {
        "row_counts": row_counts({table.name: df for table, df in table_dfs.items()}),
        "dq_summary": issues.issue_summary(payments, claims),
        "top_loss_ratio": rankings.top_loss_ratio(table_dfs[tables.POLICY_MART]),
        "top_loss_ratio_paying": rankings.top_loss_ratio_paying(
            table_dfs[tables.POLICY_MART]
        ),
        "latest_months": rankings.latest_months(table_dfs[tables.MONTHLY_MART]),
        "recent_flagged_payments": issues.get_latest_flagged_rows(payments),
        "recent_flagged_claims": issues.get_latest_flagged_rows(claims),
    }


def build_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the reports into one DataFrame, with each row's position in its report as ``place``.

    Each report has at most 25 rows, so it is safe to collect to the driver.
    """
    spark = next(iter(reports.values())).sparkSession
    collected = run_concurrently(
        spark,
        *[
            df.selectExpr(*_OVERVIEW_COLUMNS[name]).collect
            for name, df in reports.items()
        ]
    )
    rows = [
        dict(row.asDict(), report=name, place=position)
        for name, report_rows in zip(reports, collected)
        for position, row in enumerate(report_rows, 1)
    ]
    return create_local_df(spark, rows, _OVERVIEW_SCHEMA)
