"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from coverbook.tables import MONEY, RATIO, TOTAL

INSTALLMENTS_PER_YEAR = 12
INSTALLMENT_DAYS = 30
"""An installment is due on the issue date and then every thirty days."""


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null total or count with zero."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Return an aggregate expression that sums the amounts, defaulting to zero if there are none."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL)


def loss_ratio(claims_col: str, premiums_col: str) -> Column:
    """Divide claims by premiums, rounding half up to four decimal places. Return null if premiums are zero or null.

    Both columns must hold non-negative totals. Decimal division would round twice and could turn 0.12344999... into
    0.1235, so this uses integer division in basis points. Most policies have no claims and skip the division.
    """
    claims, premiums = (
        f"coalesce(CAST({name} AS {TOTAL.simpleString()}), 0)"
        for name in (claims_col, premiums_col)
    )
    basis_points = f"({claims} * 20000 + {premiums}) div ({premiums} * 2)"
    ratio = f"CASE WHEN {premiums} = 0 THEN NULL WHEN {claims} = 0 THEN 0 ELSE {basis_points} END * 0.0001"
    return expr(ratio).cast(RATIO)


def installment(annual_premium: str) -> Column:
    """Return one twelfth of the annual premium, rounded half away from zero to cents."""
    return (col(annual_premium) / INSTALLMENTS_PER_YEAR).cast(MONEY)
