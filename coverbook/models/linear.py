"""Generalized linear models, fitted with MLlib and stored as a table of terms.

Like a rating plan, the table has one coefficient per numeric feature or categorical level. Scoring is a single column
expression.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal, Self

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    concat,
    count,
    create_map,
    exp,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
)

from coverbook.session import create_local_df, run_concurrently
from coverbook.storage.warehouse import Warehouse
from coverbook.tables import Table

Family = Literal["binomial", "poisson", "gaussian"]

_PRIOR_ROWS = 10.0
"""L2 regularization strength, expressed as a number of rows. Keeps the coefficients of rare levels finite."""


@dataclass(frozen=True)
class Term:
    """The intercept (no feature), a categorical level, or a numeric feature with its training mean and stddev."""

    feature: str | None = None
    level: str | None = None
    centre: float | None = None
    spread: float | None = None
    max_deviations: float | None = None
    coefficient: float = 0.0

    def value(self) -> Column:
        """Return the standardized, clipped feature value, or 1 for the intercept. Nulls are imputed with the mean."""
        if self.feature is None:
            return lit(1.0)
        z_score = coalesce((F.col(self.feature) - self.centre) / self.spread, lit(0.0))
        limit = lit(self.max_deviations or math.inf)
        return greatest(least(z_score, limit), -limit)


@dataclass(frozen=True)
class LinearModel:
    """A fitted GLM. The link function is logit for 'binomial', log for 'poisson' and identity for 'gaussian'."""

    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        family: Family,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        min_level_rows: int = 3,
        max_deviations: float | None = 4.0,
    ) -> Self:
        """Fit a model to the ``label`` column, using the ``offset`` column if present. Scans the input several times.

        Each categorical level with at least ``min_level_rows`` rows gets its own term. Rarer levels (mostly typos) and
        levels unseen in training fall back to the intercept. Numeric features are clipped to ``max_deviations``
        standard deviations from the mean in both training and scoring, to avoid extrapolating to extreme outliers;
        pass None to disable clipping. MLlib supports at most 4,096 terms.
        """
        offset = F.col("offset") if "offset" in train_df.columns else lit(0.0)
        train_df = train_df.withColumns(
            {"label": F.col("label").cast("double"), "offset": offset}
        )
        summary, categorical_terms = run_concurrently(
            train_df.sparkSession,
            lambda: _summarize(train_df, numeric_cols),
            lambda: _get_categorical_terms(train_df, categorical_cols, min_level_rows),
        )
        non_constant_cols = [
            name for name in numeric_cols if (summary[name].spread or 0) > 1e-9
        ]
        numeric_terms = [
            Term(name, None, *summary[name], max_deviations)
            for name in non_constant_cols
        ]
        terms = numeric_terms + categorical_terms
        if not terms or not summary.label_varies:
            return cls((Term(coefficient=_fit_intercept_only(summary, family)),))

        reg_param = _PRIOR_ROWS / summary.n
        estimator = GeneralizedLinearRegression(
            family=family, offsetCol="offset", regParam=reg_param, tol=1e-3
        )
        model = estimator.fit(
            _with_features(train_df, numeric_terms, categorical_terms)
        )
        fitted_terms = [
            replace(term, coefficient=float(value))
            for term, value in zip(terms, model.coefficients)
        ]
        return cls((Term(coefficient=model.intercept), *fitted_terms))

    @classmethod
    def load(cls, warehouse: Warehouse, table: Table) -> Self:
        """Load the most recently saved model."""
        rows = sorted(
            warehouse.require(table).collect(),
            key=lambda row: (row.feature or "", row.level or ""),
        )
        return cls(tuple(Term(**row.asDict()) for row in rows))

    def save(self, warehouse: Warehouse, table: Table) -> None:
        """Save the model, overwriting any existing one."""
        warehouse.replace(
            table,
            create_local_df(warehouse.spark, map(asdict, self.terms), table.schema),
        )

    def predictor(self) -> Column:
        """Return the linear predictor (link scale), excluding any offset. The result is never null."""
        contributions = [
            term.coefficient * term.value() for term in self.terms if term.level is None
        ]
        for feature in sorted(
            {term.feature for term in self.terms if term.level is not None}
        ):
            level_terms = [term for term in self.terms if term.feature == feature]
            coefficient_map = create_map(
                *[
                    lit(x)
                    for term in level_terms
                    for x in (term.level, term.coefficient)
                ]
            )
            contributions.append(coalesce(coefficient_map[F.col(feature)], lit(0.0)))
        return sum(contributions)


def _summarize(train_df: DataFrame, numeric_cols: Sequence[str]) -> Row:
    return train_df.agg(
        count("*").alias("n"),
        (F.min("label") < F.max("label")).alias("label_varies"),
        coalesce(F.sum("label"), lit(0.0)).alias("label_sum"),
        coalesce(F.sum(exp("offset")), lit(0.0)).alias("exposure"),
        *[
            struct(avg(col).alias("centre"), stddev_pop(col).alias("spread")).alias(col)
            for col in numeric_cols
        ],
    ).first()


def _get_categorical_terms(
    train_df: DataFrame, categorical_cols: Sequence[str], min_rows: int
) -> list[Term]:
    counts_df = (
        train_df.unpivot([], list(categorical_cols), "feature", "level")
        .groupBy("feature", "level")
        .count()
    )
    frequent_levels_df = counts_df.filter(
        F.col("level").isNotNull() & (F.col("count") >= min_rows)
    )
    return [
        Term(*row)
        for row in sorted(frequent_levels_df.select("feature", "level").collect())
    ]


def _with_features(
    train_df: DataFrame, numeric_terms: list[Term], categorical_terms: list[Term]
) -> DataFrame:
    """Return label, offset and a ``features`` vector: numeric features, then sparse one-hot encoded categoricals."""
    numeric_exprs = {
        f"number_{i}": term.value() for i, term in enumerate(numeric_terms)
    }
    df = train_df.withColumns(numeric_exprs)
    input_cols = list(numeric_exprs)
    if categorical_terms:
        tokens = array(
            *[
                concat(lit(f"{name}="), name)
                for name in sorted({term.feature for term in categorical_terms})
            ]
        )
        vocabulary = [f"{term.feature}={term.level}" for term in categorical_terms]
        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "levels", "one_hot")
        df = encoder.transform(df.withColumn("levels", array_compact(tokens)))
        input_cols = [*input_cols, "one_hot"]
    assembled_df = VectorAssembler(
        inputCols=input_cols, outputCol="features"
    ).transform(df)
    return assembled_df.select("label", "offset", "features")


def _fit_intercept_only(summary: Row, family: Family) -> float:
    """Return the mean label on the link scale. Rates are smoothed by half an event to keep the result finite."""
    if family == "gaussian":
        return summary.label_sum / max(summary.n, 1)
    rate = (summary.label_sum + 0.5) / (summary.exposure + 1)
    return math.log(rate / (1 - rate) if family == "binomial" else rate)
