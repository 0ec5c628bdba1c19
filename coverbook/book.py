"""The book of business: the three raw tables and the derived views used by most jobs."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverbook import tables
from coverbook.functions.dates import timestamp_literal
from coverbook.marts import build
from coverbook.marts.flows import CashFlows
from coverbook.staging import current, stage
from coverbook.staging.rules import clean_rows
from coverbook.storage.files import table_path
from coverbook.storage.warehouse import Warehouse
from coverbook.tables import Table


class Book:
    """Lazy DataFrames over the raw tables supplied by ``read``. No data is persisted or cached."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.raw = read

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Self:
        """Open a book from a warehouse or a directory with one ``<name>.parquet`` per raw table."""
        warehouse = Warehouse(spark, data_dir)

        def read_table(table: Table) -> DataFrame:
            if warehouse.exists(table):
                return warehouse.read(table)
            return spark.read.schema(table.schema).parquet(
                table_path(data_dir, table.name)
            )

        return cls(read_table)

    @classmethod
    def as_built(cls, spark: SparkSession, data_dir: str) -> Self:
        """Like ``open``, but use the warehouse's materialized staging and mart tables if they all exist."""
        book = cls.open(spark, data_dir)
        warehouse = Warehouse(spark, data_dir)
        if all(map(warehouse.exists, (*tables.MART_LAYER, *tables.STAGING_LAYER))):
            book.staged_policies, book.staged_payments, book.staged_claims = map(
                warehouse.read, tables.STAGING_LAYER
            )
            book.policy_mart, book.monthly_mart = map(warehouse.read, tables.MART_LAYER)
            book.counted_claims = book.staged_claims
        return book

    @classmethod
    def of(cls, policies: DataFrame, payments: DataFrame, claims: DataFrame) -> Self:
        """Create a book from three DataFrames with the columns of the raw tables."""
        dfs_by_table = dict(zip(tables.RAW_LAYER, (policies, payments, claims)))
        return cls(lambda table: table.conform(dfs_by_table[table]))

    def loaded_before(self, until: datetime) -> Self:
        """Return a book of the rows ingested before ``until``. Rows with a null ``ingested_at`` are always included."""
        in_snapshot = col("ingested_at").isNull() | (
            col("ingested_at") < timestamp_literal(until)
        )
        return type(self)(lambda table: self.raw(table).filter(in_snapshot))

    def loaded_between(self, since: datetime, until: datetime) -> Self:
        """Return a book of the rows ingested from ``since`` (inclusive) to ``until`` (exclusive)."""
        in_range = (col("ingested_at") >= timestamp_literal(since)) & (
            col("ingested_at") < timestamp_literal(until)
        )
        return type(self)(lambda table: self.raw(table).filter(in_range))

    @cached_property
    def policies(self) -> DataFrame:
        return self.raw(tables.RAW_POLICIES)

    @cached_property
    def payments(self) -> DataFrame:
        return self.raw(tables.RAW_PAYMENTS)

    @cached_property
    def claims(self) -> DataFrame:
        return self.raw(tables.RAW_CLAIMS)

    @cached_property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {table.name: self.raw(table) for table in tables.RAW_LAYER}

    @cached_property
    def staged_policies(self) -> DataFrame:
        return stage.stage_policies(self.policies)

    @cached_property
    def staged_payments(self) -> DataFrame:
        return stage.stage_payments(self.payments)

    @cached_property
    def staged_claims(self) -> DataFrame:
        """Staged claims, with one row per claim and matching staged policy row."""
        return stage.stage_claims(self.claims, self.staged_policies)

    @cached_property
    def counted_claims(self) -> DataFrame:
        """Staged claims, with the policy join fan-out stored as a ``copies`` weight instead of duplicate rows."""
        return stage.stage_weighted_claims(self.claims, self.staged_policies)

    @cached_property
    def clean_payments(self) -> DataFrame:
        return stage.clean_payments(self.payments)

    @cached_property
    def clean_claims(self) -> DataFrame:
        """The rows of ``counted_claims`` with no data quality issues."""
        return clean_rows(self.counted_claims)

    @cached_property
    def current_policies(self) -> DataFrame:
        return current.current_policies(self.policies)

    @cached_property
    def current_claims(self) -> DataFrame:
        return current.current_claims(self.claims, self.current_policies)

    @cached_property
    def cash_flows(self) -> CashFlows:
        return CashFlows.of(self.clean_payments, self.clean_claims)

    @cached_property
    def policy_totals(self) -> DataFrame:
        return build.policy_totals(self.cash_flows)

    @cached_property
    def policy_mart(self) -> DataFrame:
        return build.policy_mart(self.staged_policies, self.policy_totals)

    @cached_property
    def monthly_mart(self) -> DataFrame:
        return build.monthly_mart(self.cash_flows)

    @cached_property
    def deduplicated_mart(self) -> DataFrame:
        """The policy mart built from deduplicated policies, payments and claims."""
        payments = self.clean_payments.select(*tables.PAYMENT_DEDUP_KEYS).distinct()
        flows = CashFlows.of(payments, clean_rows(self.current_claims))
        return build.policy_mart(self.current_policies, build.policy_totals(flows))
