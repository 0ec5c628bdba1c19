"""Export tables as CSV or JSON files for external consumers, and read those exports back.

Each table is written to ``<folder>/<table name>``. A previous export at that path is overwritten, but the write fails
if the directory contains anything else.
"""

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit

from coverbook.storage import files
from coverbook.tables import Table

ROWS_PER_FILE = 1_000_000
"""Limits file size, because multiline CSV is not splittable and each file must be read by a single task."""

_SPARK_FILE_PREFIXES = ("part-", "_")
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, table: Table, folder: str) -> int:
    """Write CSV files with headers and return the row count. Nulls and empty strings become empty fields."""
    path = files.join(folder, table.name)
    writer, observation = _create_overwrite_writer(table.conform(df), path)
    writer.options(**_CSV_OPTIONS, emptyValue="").csv(path)
    return observation.get["rows"]


def read_csv(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read a ``write_csv`` export. Only empty fields are null. Fails if a header or value doesn't match the schema."""
    reader = spark.read.schema(table.schema).options(**_CSV_OPTIONS)
    return reader.csv(
        files.join(folder, table.name),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_json_lines(df: DataFrame, table: Table, folder: str) -> int:
    """Write JSON Lines files and return the row count. Null fields are omitted."""
    path = files.join(folder, table.name)
    writer, observation = _create_overwrite_writer(table.conform(df), path)
    writer.json(path)

    # Spark uses the .json extension, which in a delivery denotes a JSON array.
    files.change_suffix(df.sparkSession, path, ".json", ".jsonl")
    return observation.get["rows"]


def read_json_lines(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read a ``write_json_lines`` export. Fails if a value doesn't match the schema."""
    return spark.read.json(
        files.join(folder, table.name), table.schema, mode="FAILFAST"
    )


def _create_overwrite_writer(
    df: DataFrame, path: str
) -> tuple[DataFrameWriter, Observation]:
    """Check that ``path`` is safe to overwrite, and return a writer and an Observation of its row count."""
    for entry in files.matching(
        df.sparkSession, files.join(files.escape_glob(path), "*")
    ):
        if not entry.rpartition("/")[2].lstrip(".").startswith(_SPARK_FILE_PREFIXES):
            raise FileExistsError(
                f"{entry} isn't part of an earlier export, so {path} is left as it is"
            )
    observation = Observation()
    observed_df = df.observe(observation, count(lit(1)).alias("rows"))
    return (
        observed_df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE),
        observation,
    )
