"""Gap filling for monthly time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    when,
)

from coverbook.functions.dates import month_start


def fill_missing_months(
    df: DataFrame, key: str, measure_cols: Sequence[str], through: date | None = None
) -> DataFrame:
    """Add zero-filled rows for each key's missing months, extending the series to the month of ``through`` if given."""
    end_exclusive = add_months(month_start(lit(through).cast("date")), 1)
    next_active_month = coalesce(
        lead("month").over(Window.partitionBy(key).orderBy("month")), end_exclusive
    )
    n_months = coalesce(
        F.round(months_between(next_active_month, "month")).cast("int"), lit(1)
    )
    filled_measures = {
        name: when(col("step") == 0, col(name)).otherwise(0) for name in measure_cols
    }
    return (
        df.withColumn("span", n_months)
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            key,
            add_months("month", "step").alias("month"),
            *[
                value.cast(df.schema[name].dataType).alias(name)
                for name, value in filled_measures.items()
            ],
        )
    )
