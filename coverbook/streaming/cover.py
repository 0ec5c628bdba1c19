"""Match claims to the premiums paid shortly before the loss, regardless of arrival order."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    isnull,
    lit,
    sequence,
    unix_date,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from coverbook.actuarial.payment_history import GRACE_DAYS
from coverbook.functions.dates import period_number
from coverbook.functions.money import coalesce_zero, total
from coverbook.operators.joins import lookup_join, union_all, drop_null_rows
from coverbook.session import run_concurrently
from coverbook.staging.stage import clean_payments
from coverbook.storage.scratch import pin
from coverbook.storage.warehouse import Warehouse
from coverbook.streaming.runner import start
from coverbook.tables import CLAIM_COVER, DAILY_PREMIUMS, PAYMENT_DEDUP_KEYS

_CLAIM_KEYS = list(CLAIM_COVER.key)
_LOSS_KEYS = ["policy_id", "loss_date"]


def claim_cover_check(
    payments: DataFrame,
    claims: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``claim_cover``: each claim's valid payments from sixty days before the loss through the loss date.

    A stream-stream join would keep every payment in state indefinitely, so payments are persisted as daily aggregates
    in ``daily_premiums`` instead. New claims are joined to the stored aggregates in their lookback window, and
    existing claims only to the aggregates from the current micro-batch.
    """
    events = [
        drop_null_rows(clean_payments(payments), "policy_id").select(
            *PAYMENT_DEDUP_KEYS
        ),
        drop_null_rows(claims, *_CLAIM_KEYS).select(*_CLAIM_KEYS),
    ]

    def write_batch(batch: DataFrame, tag: str) -> None:
        existing_cover = warehouse.read(CLAIM_COVER)
        daily_premiums = (
            batch.filter(isnull("claim_id"))
            .groupBy("policy_id", "payment_date")
            .agg(count("*").alias("n_payments"), total("amount").alias("premiums"))
            .withColumn("payment_year", year("payment_date"))
            .sortWithinPartitions("payment_year", "payment_date")
        )
        unseen_claims = (
            drop_null_rows(batch, "claim_id")
            .select(*_CLAIM_KEYS)
            .distinct()
            .join(existing_cover, _CLAIM_KEYS, "anti")
        )
        new_premiums, new_claims = run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(DAILY_PREMIUMS, daily_premiums, tag),
            lambda: pin(unseen_claims),
        )

        updates = _with_premiums(existing_cover, new_premiums, "inner")
        inserts = _with_premiums(
            new_claims, read_premiums_for_claims(warehouse, new_claims), "left"
        )
        sum_exprs = {
            name: coalesce_zero(name) + coalesce_zero(f"more_{name}")
            for name in ("n_payments", "premiums")
        }
        changes = (
            union_all([updates, inserts])
            .withColumns(sum_exprs)
            .withColumn("unpaid_cover", col("n_payments") == 0)
        )
        warehouse.upsert(CLAIM_COVER, changes, tag)

    return start(union_all(events), warehouse, CLAIM_COVER.name, write_batch, interval)


def read_premiums_for_claims(warehouse: Warehouse, claims: DataFrame) -> DataFrame:
    """Read the daily premium aggregates for the date ranges that cover the claims' lookback windows.

    The table is partitioned by year and sorted by date, so the scan can prune partitions and skip Parquet pages. The
    filter uses one date range per loss year, so that a single outlier date doesn't force a full scan.
    """

    def build_range_filter(date_range: list[int]) -> Column:
        start_date, end_date = (
            date_from_unix_date(lit(epoch_day)) for epoch_day in date_range
        )
        return col("payment_year").between(year(start_date), year(end_date)) & col(
            "payment_date"
        ).between(start_date, end_date)

    loss_epoch_day = unix_date("loss_date")
    date_ranges = (
        claims.groupBy(year("loss_date"))
        .agg(array(F.min(loss_epoch_day) - GRACE_DAYS, F.max(loss_epoch_day)))
        .collect()
    )
    predicate = reduce(
        operator.or_,
        [build_range_filter(date_range) for _, date_range in date_ranges],
        lit(False),
    )
    return warehouse.read(DAILY_PREMIUMS).filter(predicate)


def _with_premiums(claims: DataFrame, daily_premiums: DataFrame, how: str) -> DataFrame:
    """Add ``more_n_payments`` and ``more_premiums`` from the daily aggregates in each claim's lookback window.

    The range join is binned into periods of ``GRACE_DAYS``. Each window overlaps only two bins, which avoids pairing
    each of a policy's losses with all of its payment dates.
    """
    window_start = date_sub("loss_date", GRACE_DAYS)
    periods = sequence(
        period_number(window_start, GRACE_DAYS), period_number("loss_date", GRACE_DAYS)
    )
    windows = (
        claims.select(*_LOSS_KEYS).distinct().withColumn("period", explode(periods))
    )
    window_totals = (
        daily_premiums.withColumn("period", period_number("payment_date", GRACE_DAYS))
        .join(windows, ["policy_id", "period"])
        .filter(col("payment_date").between(window_start, col("loss_date")))
        .groupBy(*_LOSS_KEYS)
        .agg(
            F.sum("n_payments").alias("more_n_payments"),
            total("premiums").alias("more_premiums"),
        )
    )
    return lookup_join(claims, window_totals, _LOSS_KEYS, how)
