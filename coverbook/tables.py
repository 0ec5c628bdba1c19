"""Data dictionary defining the schema of every warehouse table.

No constraints are enforced. All columns are nullable, and raw and staging tables can contain duplicate ids or rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
RATIO = DecimalType(18, 4)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema. ``key`` lists the columns that an upsert uses to match the rows to replace.

    Each value of the ``partition`` columns is stored in its own directory, which enables partition pruning.
    """

    name: str
    types: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    partition: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns by name, in schema order, and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {dtype.simpleString()}) {name}"
                for name, dtype in self.types.items()
            ]
        )


# Source feed schemas.
POLICIES = Table(
    "policies",
    dict(
        policy_id=TEXT,
        issue_date=DATE,
        state=TEXT,
        product=TEXT,
        face_amount=MONEY,
        annual_premium=MONEY,
        policyholder_id=TEXT,
        status=TEXT,
    ),
)
PAYMENTS = Table(
    "premium_payments",
    dict(policy_id=TEXT, payment_date=DATE, amount=MONEY, payment_method=TEXT),
)
CLAIMS = Table(
    "claims",
    dict(
        claim_id=TEXT,
        policy_id=TEXT,
        loss_date=DATE,
        reported_date=DATE,
        paid_amount=MONEY,
        cause=TEXT,
    ),
)

POLICY_ATTRIBUTES = [name for name in POLICIES.columns if name != "policy_id"]
"""The non-key columns of a policy record."""

PAYMENT_DEDUP_KEYS = ["policy_id", "payment_date", "amount"]
"""Natural key for payments, which have no id. Excludes the payment method, which can differ between duplicates."""

# Raw layer: typed source records with an ingestion timestamp.
RAW_POLICIES = Table("raw_policies", dict(POLICIES.types, ingested_at=TIMESTAMP))
RAW_PAYMENTS = Table(
    "raw_premium_payments", dict(PAYMENTS.types, ingested_at=TIMESTAMP)
)
RAW_CLAIMS = Table("raw_claims", dict(CLAIMS.types, ingested_at=TIMESTAMP))
RAW_LAYER = (RAW_POLICIES, RAW_PAYMENTS, RAW_CLAIMS)

# Staging layer: dq_issue names the first data quality rule that a row fails, and is null for clean rows.
STG_POLICIES = Table("stg_policies", RAW_POLICIES.types)
STG_PAYMENTS = Table("stg_premium_payments", dict(RAW_PAYMENTS.types, dq_issue=TEXT))
STG_CLAIMS = Table(
    "stg_claims",
    dict(RAW_CLAIMS.types, dq_issue=TEXT),
    key=("policy_id", "ingested_at"),
)
STAGING_LAYER = (STG_POLICIES, STG_PAYMENTS, STG_CLAIMS)

# Marts: clean premiums and claims, aggregated by policy and by month.
_PERFORMANCE_COLUMNS = dict(
    total_premiums=TOTAL,
    n_payments=LONG,
    total_claims=TOTAL,
    n_claims=LONG,
    loss_ratio=RATIO,
)
_MART_POLICY_COLUMNS = {
    name: dtype for name, dtype in POLICIES.types.items() if name != "policyholder_id"
}
POLICY_MART = Table(
    "mart_policy_performance",
    _MART_POLICY_COLUMNS | _PERFORMANCE_COLUMNS,
    key=("policy_id",),
)
MONTHLY_MART = Table(
    "mart_monthly_trends",
    dict(month=DATE, premiums=TOTAL, claims=TOTAL, loss_ratio=RATIO),
    key=("month",),
)
MART_LAYER = (POLICY_MART, MONTHLY_MART)

# Extended schemas: two jobs each write an extra column that the table's other readers don't see.
RAW_PAYMENTS_WITH_FILE = Table(
    RAW_PAYMENTS.name, dict(RAW_PAYMENTS.types, file_name=TEXT)
)
POLICY_MART_WITH_REFRESHED = Table(
    POLICY_MART.name, dict(POLICY_MART.types, refreshed=BOOLEAN), POLICY_MART.key
)
EXTENDED_TABLES = {
    RAW_PAYMENTS: RAW_PAYMENTS_WITH_FILE,
    POLICY_MART: POLICY_MART_WITH_REFRESHED,
}

# Load audit tables.
LOADED_FILES = Table(
    "loaded_files",
    dict(
        dataset=TEXT, file_name=TEXT, n_records=LONG, fault=TEXT, checked_at=TIMESTAMP
    ),
)
QUARANTINE = Table(
    "quarantine",
    dict(dataset=TEXT, file_name=TEXT, line_no=LONG, line=TEXT, fault=TEXT),
)
REFRESH_RUNS = Table(
    "refresh_runs",
    dict(run_id=TEXT, delivery=TEXT, load_time=TIMESTAMP, files_digest=TEXT),
)
RESTATEMENTS = Table(
    "monthly_restatements",
    dict(
        month=DATE,
        old_premiums=TOTAL,
        old_claims=TOTAL,
        old_loss_ratio=RATIO,
        new_premiums=TOTAL,
        new_claims=TOTAL,
        new_loss_ratio=RATIO,
        loaded_before=TIMESTAMP,
    ),
)

# Tables maintained by merge and streaming jobs.
CURRENT_POLICIES = Table("current_policies", RAW_POLICIES.types, key=("policy_id",))
CURRENT_CLAIMS = Table("current_claims", RAW_CLAIMS.types, key=("claim_id",))
POLICY_HISTORY = Table(
    "policy_history",
    dict(policy_id=TEXT, version=INTEGER)
    | dict(POLICIES.types, valid_from=TIMESTAMP, valid_to=TIMESTAMP),
)
POLICY_TOTALS = Table(
    "policy_totals", dict(policy_id=TEXT) | _PERFORMANCE_COLUMNS, key=("policy_id",)
)
PAYMENT_REVIEW = Table("payment_review", STG_PAYMENTS.types)
UNIQUE_PAYMENTS = Table("unique_payments", RAW_PAYMENTS.types)
QUALITY_WINDOWS = Table(
    "payment_quality_windows",
    dict(
        window_start=DATE,
        n_rows=LONG,
        n_missing_amount=LONG,
        n_negative_amount=LONG,
        n_missing_payment_date=LONG,
    ),
)
DAILY_PREMIUMS = Table(
    "daily_premiums",
    dict(
        policy_id=TEXT,
        payment_date=DATE,
        n_payments=LONG,
        premiums=TOTAL,
        payment_year=INTEGER,
    ),
    partition=("payment_year",),
)
CLAIM_COVER = Table(
    "claim_cover",
    dict(
        claim_id=TEXT,
        policy_id=TEXT,
        loss_date=DATE,
        n_payments=LONG,
        premiums=TOTAL,
        unpaid_cover=BOOLEAN,
    ),
    key=("claim_id", "policy_id", "loss_date"),
)
LAPSE_WATCH = Table(
    "lapse_watch",
    dict(
        policy_id=TEXT,
        first_payment_date=DATE,
        last_payment_date=DATE,
        alert_date=DATE,
        resumed_on=DATE,
    ),
    key=("policy_id",),
)

# Persisted summaries and models.
PAYER_SKETCHES = Table(
    "monthly_payer_sketches", dict(month=DATE, n_payments=LONG, payers=BinaryType())
)
_MODEL_TERM_COLUMNS = dict(
    feature=TEXT,
    level=TEXT,
    centre=DOUBLE,
    spread=DOUBLE,
    max_deviations=DOUBLE,
    coefficient=DOUBLE,
)
LAPSE_MODEL = Table("lapse_model", _MODEL_TERM_COLUMNS)
FREQUENCY_MODEL = Table("frequency_model", _MODEL_TERM_COLUMNS)
SEVERITY_MODEL = Table("severity_model", _MODEL_TERM_COLUMNS)
MODEL_POINTS = Table(
    "model_points",
    dict(
        model_point=INTEGER,
        centre=ArrayType(DOUBLE),
        issue_date=DATE,
        face_amount=DOUBLE,
        annual_premium=DOUBLE,
        n_policies=LONG,
        total_face_amount=TOTAL,
        total_annual_premium=TOTAL,
    ),
)

WAREHOUSE_TABLES = (
    *RAW_LAYER,
    *STAGING_LAYER,
    *MART_LAYER,
    LOADED_FILES,
    QUARANTINE,
    REFRESH_RUNS,
    RESTATEMENTS,
    CURRENT_POLICIES,
    CURRENT_CLAIMS,
    POLICY_HISTORY,
    POLICY_TOTALS,
    PAYMENT_REVIEW,
    UNIQUE_PAYMENTS,
    QUALITY_WINDOWS,
    DAILY_PREMIUMS,
    CLAIM_COVER,
    LAPSE_WATCH,
    PAYER_SKETCHES,
    LAPSE_MODEL,
    FREQUENCY_MODEL,
    SEVERITY_MODEL,
    MODEL_POINTS,
)
