"""Full refresh, from delivered files through raw and staging tables to both marts.

Each run is first recorded in ``refresh_runs``, and every table it writes is tagged with the run id. The tags track
completed stages: an interrupted run resumes at the first table without its tag.
"""

import logging
import uuid
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql.functions import unix_micros

from coverbook import tables
from coverbook.book import Book
from coverbook.functions.dates import from_micros
from coverbook.plans.load import reload_raw_tables
from coverbook.plans.rebuild import rebuild_marts, rebuild_staging, report_contents
from coverbook.session import create_local_df
from coverbook.sources.feeds import delivery_digest
from coverbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class Run(NamedTuple):
    """A single refresh run, which may span multiple attempts."""

    run_id: str
    delivery: str
    load_time: datetime
    files_digest: str | None


def full_refresh(
    warehouse: Warehouse,
    delivery: str,
    load_time: datetime,
    stop_after: Literal["raw", "staging"] | None = None,
    start_over: bool = False,
) -> Run:
    """Reload the raw tables from the delivery's valid files, then rebuild staging and the marts.

    Unless ``start_over`` is set, the latest run is resumed with its original load time if it is incomplete and the
    delivery's files either have the same paths, sizes and timestamps or have all been removed. ``stop_after`` pauses
    the run after a layer, so that the layer can be inspected before the marts change.
    """
    run = Run(
        f"refresh-{uuid.uuid4().hex[:12]}",
        str(delivery),
        load_time,
        delivery_digest(warehouse.spark, delivery),
    )
    run = (None if start_over else _find_resumable_run(warehouse, run)) or _start(
        warehouse, run
    )
    reload_raw_tables(warehouse, run.delivery, run.load_time, run.run_id)
    if stop_after == "raw":
        return run
    rebuild_staging(warehouse, Book(warehouse.read), run.run_id)
    if stop_after == "staging":
        return run
    rebuild_marts(warehouse, run.run_id)
    report_contents(
        warehouse, (*tables.RAW_LAYER, *tables.STAGING_LAYER, *tables.MART_LAYER)
    )
    return run


def _start(warehouse: Warehouse, run: Run) -> Run:
    run_record = create_local_df(
        warehouse.spark, [run._asdict()], tables.REFRESH_RUNS.schema
    )
    warehouse.append(tables.REFRESH_RUNS, run_record, run.run_id)
    return run


def _find_resumable_run(warehouse: Warehouse, requested_run: Run) -> Run | None:
    run_ids = warehouse.tags(tables.REFRESH_RUNS)
    if not run_ids or all(
        run_ids[-1] in warehouse.tags(mart) for mart in tables.MART_LAYER
    ):
        return None
    run_record = warehouse.read_tagged(tables.REFRESH_RUNS, run_ids[-1])
    delivery, micros, digest = run_record.select(
        "delivery", unix_micros("load_time"), "files_digest"
    ).first()
    if delivery != requested_run.delivery or requested_run.files_digest not in (
        digest,
        None,
    ):
        return None
    log.info("continuing %s", run_ids[-1])
    return Run(run_ids[-1], delivery, from_micros(micros), digest)
