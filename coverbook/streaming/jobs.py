"""Registry of streaming jobs and their sources in the landing directory."""

from typing import Literal

from pyspark.sql.streaming import StreamingQuery

from coverbook.storage import files
from coverbook.storage.warehouse import Warehouse
from coverbook.streaming import cover, intake, lapses, totals
from coverbook.streaming.runner import read_parquet_stream
from coverbook.tables import RAW_CLAIMS, RAW_PAYMENTS

StreamName = Literal[
    "load_payment_files",
    "stage_payments",
    "stage_claims",
    "unique_payments",
    "monthly_trends",
    "policy_totals",
    "quality_windows",
    "claim_cover_check",
    "watch_lapses",
]

_ROW_STREAMS = {
    "stage_payments": (intake.stage_payments, [RAW_PAYMENTS]),
    "stage_claims": (intake.stage_claims, [RAW_CLAIMS]),
    "unique_payments": (intake.unique_payments, [RAW_PAYMENTS]),
    "monthly_trends": (totals.monthly_trends, [RAW_PAYMENTS, RAW_CLAIMS]),
    "policy_totals": (totals.policy_totals, [RAW_PAYMENTS, RAW_CLAIMS]),
    "quality_windows": (totals.quality_windows, [RAW_PAYMENTS]),
    "claim_cover_check": (cover.claim_cover_check, [RAW_PAYMENTS, RAW_CLAIMS]),
    "watch_lapses": (lapses.watch_lapses, [RAW_PAYMENTS]),
}


def start_stream(
    name: StreamName,
    landing_dir: str,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the named stream, resuming from its checkpoint.

    'load_payment_files' reads the CSV files in ``landing_dir``. The others read Parquet files from its subdirectories
    ``raw_premium_payments`` and ``raw_claims``.
    """
    if name == "load_payment_files":
        return intake.load_payment_files(landing_dir, warehouse, interval)
    job, source_tables = _ROW_STREAMS[name]
    streams = [
        read_parquet_stream(warehouse.spark, table, files.join(landing_dir, table.name))
        for table in source_tables
    ]
    return job(*streams, warehouse, interval)
