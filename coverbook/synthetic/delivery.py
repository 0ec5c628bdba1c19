"""Generate a complete synthetic delivery in the file formats that the loader accepts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook import tables
from coverbook.session import run_concurrently
from coverbook.sources import exports
from coverbook.synthetic import defects, records
from coverbook.synthetic.defects import DEFAULT_RATES, DefectRates

log = logging.getLogger(__name__)


def generate_records(
    spark: SparkSession,
    n_policies: int,
    as_of: date,
    seed: int,
    rates: DefectRates = DEFAULT_RATES,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Generate policies, payments and claims in their feed schemas, injecting defects into payments and claims."""
    policies = records.generate_policies(spark, n_policies, as_of, seed)
    payments = defects.corrupt_payments(
        records.generate_payment_schedule(policies, as_of, seed), seed, rates
    )
    payments = defects.add_duplicate_payments(
        tables.PAYMENTS.conform(payments), seed, rates
    )
    claims = defects.corrupt_claims(
        records.derive_claims(policies, as_of, seed), policies, seed, rates
    )
    return policies, tables.PAYMENTS.conform(payments), tables.CLAIMS.conform(claims)


def generate_delivery(
    spark: SparkSession,
    n_policies: int,
    as_of: date,
    seed: int,
    output_dir: str,
    rates: DefectRates = DEFAULT_RATES,
) -> dict[str, int]:
    """Write the three feeds under ``output_dir`` and return the record count of each."""
    policies, payments, claims = generate_records(spark, n_policies, as_of, seed, rates)
    counts = run_concurrently(
        spark,
        lambda: exports.write_csv(policies, tables.POLICIES, output_dir),
        lambda: exports.write_csv(payments, tables.PAYMENTS, output_dir),
        lambda: exports.write_json_lines(claims, tables.CLAIMS, output_dir),
    )
    counts_by_table = {
        table.name: n
        for table, n in zip((tables.POLICIES, tables.PAYMENTS, tables.CLAIMS), counts)
    }
    log.info("generated %s in %s", counts_by_table, output_dir)
    return counts_by_table
