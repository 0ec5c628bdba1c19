"""Helpers for applying Python functions to a text column in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_CHARS = 2**16
"""Target characters per chunk. Arrow batches are split because intermediate arrays use tens of bytes per character."""

CHUNK_TEXTS = 2**12


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each value as a string. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return (
        str(text.as_buffer(), "utf-8", "replace") if text.is_valid else ""
        for text in texts
    )


def iter_text_chunks(
    texts: Iterable[str], chunk_chars: int = CHUNK_CHARS
) -> Iterator[list[str]]:
    """Yield chunks of whole texts, ending each once it reaches ``chunk_chars`` characters or ``CHUNK_TEXTS`` texts."""
    chunk, num_chars = [], 0
    for text in texts:
        chunk.append(text)
        num_chars += len(text)
        if num_chars >= chunk_chars or len(chunk) == CHUNK_TEXTS:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


def map_texts(
    text: Column | str,
    func: Callable[[list[str]], Sequence],
    return_type: str,
    chunk_chars: int = CHUNK_CHARS,
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF. It must return one ``return_type`` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type)
            for chunk in iter_text_chunks(iter_strings(texts), chunk_chars)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into filters on its result and run it twice.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(text)
