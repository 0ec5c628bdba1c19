"""Top-k rankings over the marts. Ties are always broken, so results are deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, desc_nulls_first, desc_nulls_last

from coverbook.operators.ranking import top_per_group, top_rows

_LOSS_METRIC_COLUMNS = ["total_premiums", "total_claims", "loss_ratio"]


def filter_paying_policies(policy_mart: DataFrame) -> DataFrame:
    """Return the policy rows with positive total premiums."""
    return policy_mart.filter(col("total_premiums") > 0)


def top_loss_ratio(policy_mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by loss ratio. Null ratios sort last."""
    return top_rows(policy_mart, desc_nulls_last("loss_ratio"), k)


def top_loss_ratio_paying(policy_mart: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` rows by loss ratio among policies that have paid premiums."""
    return top_loss_ratio(
        filter_paying_policies(policy_mart).select(
            "policy_id", "product", "state", "status", *_LOSS_METRIC_COLUMNS
        ),
        k,
    )


def latest_months(monthly_mart: DataFrame, k: int = 12) -> DataFrame:
    """Return the latest ``k`` months. The null month, if present, sorts first."""
    return top_rows(monthly_mart, desc_nulls_first("month"), k)


def rank_top_policies_per_segment(policy_mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` paying policies by loss ratio for each state and product, with the rank in ``place``."""
    segment_columns = ["state", "product"]
    order_by = [desc("loss_ratio"), asc("policy_id")]
    ranked = top_per_group(
        filter_paying_policies(policy_mart), segment_columns, order_by, k, "place"
    )
    return ranked.select(*segment_columns, "place", "policy_id", *_LOSS_METRIC_COLUMNS)
