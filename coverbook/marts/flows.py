"""Cash flows: the clean payments and claims that every mart aggregates."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coverbook.functions.money import coalesce_zero, total
from coverbook.operators.copies import weighted_amount, copies
from coverbook.operators.joins import union_all, drop_null_rows
from coverbook.operators.salting import estimate_hot_keys, salted_lookup_join

AMOUNT_COLUMNS = ("premiums", "claims")
_INFLOW_COLUMNS = ("premiums", "n_payments")
_OUTFLOW_COLUMNS = ("claims", "n_claims")


@dataclass(frozen=True)
class CashFlows:
    """Premium inflows and claim outflows, each with ``policy_id`` and ``entry_date`` columns.

    ``paid_in`` also has ``premiums`` and ``n_payments``; ``paid_out`` has ``claims`` and ``n_claims``.
    """

    paid_in: DataFrame
    paid_out: DataFrame

    @classmethod
    def of(cls, clean_payments: DataFrame, clean_claims: DataFrame) -> Self:
        """Build cash flows, using the payment date or the claim's reported date as ``entry_date``."""
        inflows = clean_payments.selectExpr(
            "policy_id",
            "payment_date AS entry_date",
            "amount AS premiums",
            "1L AS n_payments",
        )
        outflows = clean_claims.select(
            "policy_id",
            col("reported_date").alias("entry_date"),
            weighted_amount(clean_claims, "paid_amount").alias("claims"),
            copies(clean_claims).alias("n_claims"),
        )
        return cls(inflows, outflows)

    def rows(self) -> DataFrame:
        """Union inflows and outflows. Measures that don't apply to a row are null."""
        return union_all([self.paid_in, self.paid_out])

    def dated_rows_with(self, policies: DataFrame) -> DataFrame:
        """Inner join the cash flows with a non-null ``entry_date`` to ``policies`` on ``policy_id``."""
        dated = drop_null_rows(self.rows(), "entry_date")
        return salted_lookup_join(
            dated,
            policies,
            "policy_id",
            "inner",
            estimate_hot_keys(self.paid_in, "policy_id"),
        )

    def summed_by(self, key_name: str, key: Column) -> DataFrame:
        """Sum all four measures by ``key``, aliased as ``key_name``. Missing measures default to zero.

        Payments and claims are aggregated separately before the join. This avoids join fan-out and lets the long
        payments scan run without waiting for claims to be joined to their policies.
        """
        inflows = self.paid_in.groupBy(key.alias(key_name)).agg(*sums(*_INFLOW_COLUMNS))
        outflows = self.paid_out.groupBy(key.alias(key_name)).agg(
            *sums(*_OUTFLOW_COLUMNS)
        )
        joined = inflows.join(outflows, key_name, "full")
        return joined.withColumns(
            {
                name: coalesce_zero(name)
                for name in (*_INFLOW_COLUMNS, *_OUTFLOW_COLUMNS)
            }
        )


def sums(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name and defaulting to zero."""
    return [
        (total(name) if name in AMOUNT_COLUMNS else coalesce_zero(F.sum(name))).alias(
            name
        )
        for name in measures
    ]
