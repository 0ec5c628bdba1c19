"""Bounded, deterministic sampling of labelled rows for training classifiers."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, coalesce, col, lit, when

from coverbook.functions.draws import KeyedRandom
from coverbook.operators.joins import drop_null_rows
from coverbook.storage.scratch import pin, temporary_pins

MAX_LABELS = 256


def sample_balanced(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows with a non-null ``label``, with a roughly equal quota per label.

    Rows are selected by a hash of their values. The added ``draw`` column defines a random order in which every
    prefix is also balanced. Nearly all unselected rows are filtered out before the shuffle.
    """
    labelled = drop_null_rows(df, "label")
    rng = KeyedRandom(seed, *df.columns)
    distinct_count = approx_count_distinct(rng.bits("identity"), 0.02)
    label_counts = (
        labelled.groupBy("label")
        .agg(distinct_count)
        .orderBy("label")
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")

    class_size = coalesce(
        *[when(col("label") == label, count) for label, count in label_counts], lit(0)
    )
    with_draw = labelled.withColumn("draw", rng.uniform("example") * class_size)
    return (
        with_draw.filter(col("draw") * len(label_counts) < max_rows)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )


def collect_texts(sample: DataFrame, max_chars: int) -> tuple[list[str], list]:
    """Collect a bounded sample's full texts and labels in ``draw`` order until their length reaches ``max_chars``."""
    with temporary_pins(sample.sparkSession):
        pinned = pin(sample.select("draw", "text", "label"))
        lengths = sorted(pinned.select("draw", F.length("text")).collect())
        running_totals = accumulate(length for _, length in lengths)
        cutoff = next(
            (
                draw
                for (draw, _), total in zip(lengths, running_totals)
                if total >= max_chars
            ),
            float("inf"),
        )
        rows = sorted(pinned.filter(col("draw") <= cutoff).collect())
    return [row.text for row in rows], [row.label for row in rows]
