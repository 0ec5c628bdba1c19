"""Helpers for adding operator results to document DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from coverbook.operators.joins import lookup_join


def coalesce_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def text_digest() -> Column:
    """Hash the text to distinguish documents that share a ``doc_id``, since IDs can be duplicated or null."""
    return xxhash64(coalesce_empty())


def join_to_documents(
    docs: DataFrame, lookup: DataFrame, how: str = "left", **join_keys: Column
) -> DataFrame:
    """Join the non-key columns of ``lookup``, which must have at most one row per key, to the documents.

    ``join_keys`` maps each key column of ``lookup`` to an expression on ``docs``. The join is null-safe. Document
    columns are packed into a struct to avoid name collisions, and only pass through the join if selected later.
    """
    added_cols = [name for name in lookup.columns if name not in join_keys]
    keyed = docs.select(
        struct("*").alias("_document"),
        *[key.alias(name) for name, key in join_keys.items()]
    )
    return _unpack_document(
        lookup_join(keyed, lookup, list(join_keys), how, nulls_match=True),
        docs,
        added_cols,
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    packed = docs.select(struct("*").alias("_document"), struct_col.alias("_fields"))
    return _unpack_document(
        packed.select("_document", "_fields.*"),
        docs,
        packed.schema["_fields"].dataType.names,
    )


def _unpack_document(
    df: DataFrame, docs: DataFrame, added_cols: list[str]
) -> DataFrame:
    return df.select(
        *[
            col("_document")[name].alias(name)
            for name in docs.drop(*added_cols).columns
        ],
        *added_cols
    )
