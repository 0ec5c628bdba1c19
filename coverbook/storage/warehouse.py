"""Parquet tables with atomic commits, so that a job can fail at any point and be rerun safely.

Spark's overwrite mode deletes a table before writing the new data, and its append mode is not idempotent. Each
write therefore goes to its own Parquet directory, ``<root>/<table>/<version>.<mode>.<tag>.<attempt>``, and is
committed only once Spark writes the ``_SUCCESS`` marker. Nothing is modified in place or deleted.

A write can carry a tag, such as a run or micro-batch id, as an idempotency key. A table applies each tag once, which
makes reruns safe and leaves a permanent record of what was applied. Appends may run concurrently; all other writes
require a single writer per table.

Commits are periodically recorded in a commit log, ``<root>/<table>/_ledger/<version>``. Only newer directories are then
checked for markers, so reads don't slow down as history grows, and superseded directories can be expired entirely.
"""

import re
import uuid
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from coverbook.operators.joins import lookup_join, union_all
from coverbook.session import create_local_df
from coverbook.storage import files
from coverbook.storage.scratch import new_scratch_path
from coverbook.tables import WAREHOUSE_TABLES, Table

MAX_UPSERTS = 10
"""Number of upserts after which a table is compacted to keep reads cheap."""

WRITES_PER_LEDGER = 100

_SUCCESS_MARKER = "/_SUCCESS"
_COMMIT_LOG = "_ledger"
_VERSION_DIGITS = 10


class _Commit(NamedTuple):
    number: int
    mode: str
    tag: str
    path: str


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._ledgers: dict[str, tuple[str, list[_Commit]]] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the warehouse at ``root``, or a new one in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def exists(self, table: Table) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._writes(table))

    def tables(self) -> dict[str, DataFrame]:
        """Return a DataFrame for every existing table, keyed by name."""
        return {
            table.name: self.read(table)
            for table in WAREHOUSE_TABLES
            if self.exists(table)
        }

    def tags(self, table: Table) -> list[str]:
        """Return the table's commit tags, oldest first, with an empty string for each untagged commit."""
        return [commit.tag for commit in self._writes(table)]

    def location(self, table: Table) -> str:
        """Return a glob pattern for the table's active data directories, for tools that read plain Parquet."""
        commits = _active_commits(self._writes(table))
        if not commits or any(commit.mode == "upsert" for commit in commits):
            raise LookupError(
                f"{table.name} is missing from {self.root}, or has upserts that only a read merges"
            )
        dir_names = ",".join(commit.path.rpartition("/")[2] for commit in commits)
        return self._pattern(table, f"{{{dir_names}}}")

    def superseded(self, table: Table) -> list[str]:
        """List existing data directories and commit logs that are no longer needed for reads or tag tracking."""
        active = _active_commits(self._writes(table))
        existing_paths = set(files.matching(self.spark, self._pattern(table, "*")))
        stale_dirs = [
            commit.path
            for commit in self._entered(table)
            if commit.path in existing_paths and commit not in active
        ]
        return stale_dirs + self._ledger_files(table)[:-1]

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes. A missing table reads as empty."""
        commits = _active_commits(self._writes(table))
        upserts = [commit for commit in commits if commit.mode == "upsert"]
        if not upserts:
            return self._scan(table, commits)
        dfs_by_commit = {
            commit: self._scan(table, [commit]).withColumn("_write", lit(commit.number))
            for commit in commits
        }
        upserted = union_all(dfs_by_commit[commit] for commit in upserts)
        latest_versions = upserted.groupBy(*table.key).agg(
            F.max("_write").alias("_latest")
        )
        joined = lookup_join(
            union_all(dfs_by_commit.values()),
            latest_versions,
            table.key,
            nulls_match=True,
        )
        return joined.filter(col("_write") >= coalesce("_latest", "_write")).select(
            *table.columns
        )

    def require(self, table: Table) -> DataFrame:
        """Like ``read``, but raise ``LookupError`` for a missing table instead of treating it as empty."""
        if not self.exists(table):
            raise LookupError(f"{self.root} holds no {table.name}")
        return self.read(table)

    def read_tagged(self, table: Table, tag: str) -> DataFrame:
        """Read the rows written with ``tag``. The result is empty if they have been expired."""
        tagged_commits = [
            commit for commit in self._writes(table) if commit.tag == tag
        ][:1]
        return self._scan(
            table,
            [
                commit
                for commit in tagged_commits
                if files.matching(self.spark, files.escape_glob(commit.path))
            ],
        )

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it doesn't exist."""
        if not self.exists(table):
            self.append(table, self._scan(table, []))

    def replace(self, table: Table, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write_once(table, df, "replace", tag)

    def append(self, table: Table, df: DataFrame, tag: str = "") -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._write_once(table, df, "append", tag)

    def upsert(self, table: Table, df: DataFrame, tag: str = "") -> DataFrame:
        """Upsert ``df``, replacing all existing rows with the same key, and return the written rows.

        Only ``df`` is written (merge-on-read). Keys need not be unique, and key matching is null-safe.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        written = self._write_once(table, df, "upsert", tag)
        if (
            sum(
                commit.mode == "upsert"
                for commit in _active_commits(self._writes(table))
            )
            >= MAX_UPSERTS
        ):
            self._rewrite(table)
        return written

    def compact(self, table: Table) -> None:
        """Compact the table's active commits into one and record all commits in the commit log."""
        self._rewrite(table)
        self._enter(table, at_least=1)

    def _rewrite(self, table: Table) -> None:
        commits = _active_commits(self._writes(table))
        if len(commits) > 1:
            self._write(
                table,
                self.read(table),
                commits[-1].number + 1,
                "replace",
                commits[-1].tag,
            )

    def _write_once(
        self, table: Table, df: DataFrame, mode: str, tag: str
    ) -> DataFrame:
        if not re.fullmatch(r"[A-Za-z0-9_-]*", tag):
            raise ValueError(f"a tag holds only letters, digits, '_' and '-': {tag!r}")
        commits = self._writes(table)
        if tag and any(commit.tag == tag for commit in commits):
            return self.read_tagged(table, tag)
        return self._write(
            table, df, commits[-1].number + 1 if commits else 1, mode, tag
        )

    def _write(
        self, table: Table, df: DataFrame, version: int, mode: str, tag: str
    ) -> DataFrame:
        path = files.join(
            self.root,
            table.name,
            f"{version:0{_VERSION_DIGITS}d}.{mode}.{tag}.{uuid.uuid4().hex[:8]}",
        )
        writer = table.conform(df).write.partitionBy(*table.partition)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        if mode == "replace" and version >= WRITES_PER_LEDGER:
            self._enter(table, at_least=WRITES_PER_LEDGER)
        return self._scan(table, [_Commit(version, mode, tag, path)])

    def _writes(self, table: Table) -> list[_Commit]:
        logged_commits = self._entered(table)
        dir_pattern = self._pattern(
            table,
            _glob_versions_after(logged_commits[-1].number if logged_commits else 0)
            + "*.*.*.*",
        )
        markers = files.matching(self.spark, dir_pattern + _SUCCESS_MARKER)
        return logged_commits + [
            _parse_commit_path(marker.removesuffix(_SUCCESS_MARKER))
            for marker in markers
        ]

    def _entered(self, table: Table) -> list[_Commit]:
        """Return the commits in the latest commit log file, which is cached because it is immutable."""
        if not (log_files := self._ledger_files(table)):
            return []
        if self._ledgers.get(table.name, [None])[0] != log_files[-1]:
            table_dir = log_files[-1].rpartition(f"/{_COMMIT_LOG}/")[0]
            dir_names = files.read_text(self.spark, log_files[-1]).split()
            self._ledgers[table.name] = log_files[-1], [
                _parse_commit_path(files.join(table_dir, name)) for name in dir_names
            ]
        return self._ledgers[table.name][1]

    def _enter(self, table: Table, at_least: int) -> None:
        commits = self._writes(table)
        if len(commits) - len(self._entered(table)) >= at_least:
            log_path = files.join(
                self.root,
                table.name,
                _COMMIT_LOG,
                f"{commits[-1].number:0{_VERSION_DIGITS}d}",
            )
            files.write_text_atomic(
                self.spark,
                log_path,
                "\n".join(commit.path.rpartition("/")[2] for commit in commits),
            )

    def _ledger_files(self, table: Table) -> list[str]:
        return files.matching(
            self.spark,
            self._pattern(table, files.join(_COMMIT_LOG, "[0-9]" * _VERSION_DIGITS)),
        )

    def _pattern(self, table: Table, relative_pattern: str) -> str:
        return files.join(files.escape_glob(self.root), table.name, relative_pattern)

    def _scan(self, table: Table, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], table.schema)
        # Without this option, partition discovery fails across multiple base directories.
        reader = self.spark.read.schema(table.schema).option(
            "ignoreInvalidPartitionPaths", bool(table.partition)
        )
        return reader.parquet(*[files.escape_glob(commit.path) for commit in commits])


def _parse_commit_path(path: str) -> _Commit:
    version, mode, tag, _ = path.rpartition("/")[2].split(".")
    return _Commit(int(version), mode, tag, path)


def _glob_versions_after(version: int) -> str:
    """Build a glob pattern matching the prefixes of zero-padded versions greater than ``version``."""
    digits = f"{version:0{_VERSION_DIGITS}d}"
    prefixes = [
        f"{digits[:index]}[{int(digit) + 1}-9]"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]
    return f"{{{','.join(prefixes)}}}"


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits from the latest replace onward, or all commits if there is no replace."""
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.mode == "replace"),
            default=0,
        ) :
    ]
