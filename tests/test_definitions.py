"""Check that every built-in query with a SQL definition returns the same rows as that definition.

Physical plans must not contain Cartesian products, nested loop joins or Python execution on the executors.
"""

import re

import pytest

from coverbook.definitions import load_definitions
from coverbook.reports import discover_queries
from tests.support import assert_same_rows, physical_plan, records, run_sql

ORDERED_QUERIES = {
    "dq_summary",
    "latest_months",
    "mart_monthly_trends",
    "recent_flagged_claims",
    "recent_flagged_payments",
    "row_count_audit",
    "top_loss_ratio",
    "top_loss_ratio_paying",
}


@pytest.mark.parametrize("book", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() & load_definitions().keys())
)
def test_query_matches_sql_definition(spark, data, name, book):
    result_df = discover_queries()[name](spark, data[book])
    assert not re.search("Cartesian|NestedLoop|Python", physical_plan(result_df))
    actual = records(result_df)
    assert_same_rows(
        actual,
        run_sql(data[book], load_definitions()[name]),
        ordered=name in ORDERED_QUERIES,
    )
    assert actual or book == "empty"
