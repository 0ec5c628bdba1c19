"""Evaluate models on holdout data, using metrics computed independently in the tests."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from coverbook import tables
from coverbook.book import Book
from coverbook.defaults import AS_OF
from coverbook.models import (
    forecast,
    frequency,
    lapse,
    queries,
    relativities,
    severity,
    suspicion,
)
from coverbook.models.linear import LinearModel
from coverbook.storage.scratch import pin
from tests.support import (
    assert_same_rows,
    create_book,
    claim,
    create_df,
    money,
    payment,
    policy,
    records,
    run_sql,
    collect_sorted_tuples,
)

EXPECTED_ROWS = {
    queries.lapse_risk_model: """
        SELECT policy_id, policy_id[-1] IN ('0', '5') AS held_out, status = 'Lapsed' AS lapsed FROM current_policies""",
    queries.claim_frequency_model: """
        SELECT policy_id, policy_id[-1] IN ('0', '5') AS held_out, DATE '2025-07-01' - issue_date AS exposure_days,
            count(claim_id) FILTER (dq_issue IS NULL) AS n_claims
        FROM current_policies LEFT JOIN current_claims USING (policy_id) WHERE exposure_days > 0 GROUP BY ALL""",
    queries.claim_severity_model: """
        SELECT claim_id, claim_id[-1] IN ('0', '5') AS held_out,
            dq_issue IS NULL AND paid_amount > 0 AS labelled, paid_amount
        FROM current_claims JOIN current_policies USING (policy_id)""",
}


def column_to_array(rows, col_name):
    return np.array([float(row[col_name]) for row in rows])


@pytest.mark.parametrize("book", ["awkward", "empty"])
@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_every_row_gets_a_finite_positive_prediction(spark, data, query, book):
    rows = records(query(spark, data[book]))
    assert all(0 < row.popitem()[1] < math.inf for row in rows)
    assert_same_rows(rows, run_sql(data[book], EXPECTED_ROWS[query]))


@pytest.mark.parametrize(("book", "least_area"), [("sf0.01", 0.62), ("sf0.1", 0.70)])
def test_lapse_model_meets_minimum_roc_auc(spark, data, book, least_area):
    scores_df = queries.lapse_risk_model(spark, data[book])
    rows = records(scores_df.filter("held_out AND lapsed IS NOT NULL"))
    probability = column_to_array(rows, "lapse_probability")
    lapsed = column_to_array(rows, "lapsed") == 1
    auc = (np.sign(probability[lapsed, None] - probability[~lapsed]).mean() + 1) / 2
    assert auc >= least_area
    assert probability.mean() == pytest.approx(lapsed.mean(), abs=0.06)
    assert lapse.quality(scores_df)["roc_area"] == pytest.approx(auc, abs=1e-9)


@pytest.mark.parametrize(("book", "most_of_baseline"), [("sf0.01", 1), ("sf0.1", 0.95)])
def test_frequency_model_beats_constant_rate_baseline(
    spark, data, book, most_of_baseline
):
    scores_df = queries.claim_frequency_model(spark, data[book])
    holdout_rows = records(scores_df.filter("held_out"))
    train_rows = records(scores_df.filter("NOT held_out"))
    actual = column_to_array(holdout_rows, "n_claims")
    expected = column_to_array(holdout_rows, "expected_claims")
    baseline_rate = (
        column_to_array(train_rows, "n_claims").sum()
        / column_to_array(train_rows, "exposure_days").sum()
    )

    def poisson_deviance(predicted):
        return (
            2
            * (
                actual * np.log(np.maximum(actual, 1) / predicted) - actual + predicted
            ).sum()
        )

    assert poisson_deviance(expected) < most_of_baseline * poisson_deviance(
        column_to_array(holdout_rows, "exposure_days") * baseline_rate
    )
    assert len(holdout_rows) < 5000 or expected.sum() == pytest.approx(
        actual.sum(), rel=0.15
    )
    assert frequency.quality(scores_df)["deviance"] == pytest.approx(
        poisson_deviance(expected)
    )


def test_frequency_model_trains_on_all_claims(spark):
    policies = [
        policy(f"P{i}1", product="Group Term" if i < 4 else "UL") for i in range(400)
    ]
    claims = [claim(f"C{i}", f"P{i if i < 100 else i % 4}1") for i in range(500)]
    book = create_book(spark, policies, claims=claims)
    examples_df = pin(
        frequency.examples(book.current_policies, book.current_claims, AS_OF)
    )
    scores = records(frequency.score(examples_df, frequency.train(examples_df)))
    assert column_to_array(scores, "expected_claims").sum() == pytest.approx(
        500, rel=0.01
    )
    # Each Group Term policy has 101 claims; the prior shrinks that product's factor slightly toward the others.
    assert 85 < column_to_array(scores, "expected_claims").max() <= 101


def test_linear_model_fits_one_term_per_category_at_high_cardinality(spark):
    df = spark.range(20_000).selectExpr(
        "string(id % 100) AS product", "double(id % 100) AS label"
    )
    model = LinearModel.fit(df, "gaussian", [], ["product"])
    assert len(model.terms) == 101
    [(max_error,)] = collect_sorted_tuples(
        df.agg(F.max(F.abs(model.predictor() - col("label"))))
    )
    assert max_error < 0.1


@pytest.mark.parametrize(("book", "most_of_baseline"), [("sf0.01", 1), ("sf0.1", 0.75)])
def test_severity_model_beats_median_baseline(spark, data, book, most_of_baseline):
    scores_df = queries.claim_severity_model(spark, data[book])
    holdout_rows = records(scores_df.filter("labelled AND held_out"))
    median = np.median(
        column_to_array(
            records(scores_df.filter("labelled AND NOT held_out")), "paid_amount"
        )
    )

    def mean_abs_log_error(predicted):
        return np.abs(
            np.log(predicted / column_to_array(holdout_rows, "paid_amount"))
        ).mean()

    assert mean_abs_log_error(
        column_to_array(holdout_rows, "predicted_amount")
    ) < most_of_baseline * mean_abs_log_error(median)
    assert severity.quality(scores_df)["error"] == pytest.approx(
        mean_abs_log_error(column_to_array(holdout_rows, "predicted_amount"))
    )


@pytest.mark.parametrize(
    ("kind", "label"),
    [(lapse, "lapsed"), (frequency, "n_claims"), (severity, "paid_amount")],
)
def test_saved_model_has_no_holdout_label_leakage(spark, data, warehouse, kind, label):
    book = Book.open(spark, data["sf0.001"])
    inputs = {
        lapse: (book.current_policies,),
        frequency: (book.current_policies, book.current_claims, AS_OF),
        severity: (book.current_claims, book.current_policies),
    }
    examples_df = pin(kind.examples(*inputs[kind]))
    perturbed_label = lit(77).cast(examples_df.schema[label].dataType)
    perturbed_model = kind.train(
        examples_df.withColumn(
            label, when(col("held_out"), perturbed_label).otherwise(col(label))
        )
    )
    perturbed_model.save(warehouse, tables.LAPSE_MODEL)
    loaded_model = LinearModel.load(warehouse, tables.LAPSE_MODEL)
    assert_same_rows(
        records(kind.score(examples_df, loaded_model)),
        records(kind.score(examples_df, kind.train(examples_df))),
    )


@pytest.mark.parametrize("book", ["sf0.001", "sf0.01", "sf0.1"])
def test_model_points_form_compact_clusters(spark, data, warehouse, book):
    eligible_sql = "FROM current_policies WHERE issue_date NOTNULL AND face_amount > 0 AND annual_premium > 0 ORDER BY 1"
    policies = run_sql(data[book], eligible_sql)
    log_amounts = [
        np.log(column_to_array(policies, col_name))
        for col_name in ("face_amount", "annual_premium")
    ]
    features = np.column_stack(
        [[row["issue_date"].toordinal() for row in policies], *log_amounts]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    policy_ids, clusters, distances = zip(
        *collect_sorted_tuples(
            queries.policy_model_points(spark, data[book], warehouse.root)
        )
    )
    assert list(policy_ids) == [row["policy_id"] for row in policies]
    assert set(clusters) <= set(range(20))
    centroids = {
        cluster: features[np.array(clusters) == cluster].mean(axis=0)
        for cluster in set(clusters)
    }
    assigned_distances = np.linalg.norm(
        features - [centroids[cluster] for cluster in clusters], axis=1
    )
    nearest_distances = np.min(
        [
            np.linalg.norm(features - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert np.allclose(distances, assigned_distances)
    assert (assigned_distances**2).sum() <= 0.15 * (features**2).sum()
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.95

    model_points = records(warehouse.read(tables.MODEL_POINTS))
    assert {row["model_point"]: row["n_policies"] for row in model_points} == Counter(
        clusters
    )
    assert sum(row["total_face_amount"] for row in model_points) == sum(
        row["face_amount"] for row in policies
    )


@pytest.mark.parametrize("book", ["awkward", "empty"])
def test_unsupervised_models_handle_edge_case_and_empty_data(spark, data, book):
    for query in (queries.policy_model_points, queries.premium_forecast):
        assert all(
            0 <= row.popitem()[1] < math.inf
            for row in records(query(spark, data[book]))
        )
    ranking = collect_sorted_tuples(
        queries.suspicious_claim_ranking(spark, data[book]), "place", "suspicion_score"
    )
    clean_claims = run_sql(data[book], "FROM current_claims WHERE dq_issue IS NULL")
    assert [rank for rank, _ in ranking] == list(range(1, len(clean_claims) + 1))
    assert [score for _, score in ranking] == sorted(
        (score for _, score in ranking), reverse=True
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data):
    monthly_sql = """SELECT product, date_trunc('month', payment_date)::DATE AS month, sum(amount) AS paid
        FROM clean_payments JOIN current_policies USING (policy_id) WHERE product NOTNULL GROUP BY ALL"""
    premiums = Counter(
        {
            (row["product"], row["month"]): row["paid"]
            for row in run_sql(data["sf0.1"], monthly_sql)
        }
    )
    products = sorted({product for product, month in premiums if month.year == 2024})
    forecast_keys = [
        (product, date(2025, month, 1)) for product in products for month in range(1, 7)
    ]

    rows = collect_sorted_tuples(queries.premium_forecast(spark, data["sf0.1"]))
    assert [row[:3] for row in rows] == [(*key, premiums[key]) for key in forecast_keys]
    total_abs_error = sum(
        abs(predicted - float(actual)) for _, _, actual, predicted in rows
    )
    assert total_abs_error <= 0.2 * float(sum(premiums[key] for key in forecast_keys))
    assert total_abs_error < sum(
        abs(premiums[product, month] - premiums[product, month.replace(year=2024)])
        for product, month in forecast_keys
    )


def test_forecast_excludes_forecast_period_from_training(spark):
    daily_payments = [
        payment("P1", date(2024, 1, 1) + timedelta(days), 10) for days in range(366)
    ]
    book = create_book(
        spark, [policy("P1")], [*daily_payments, payment("P1", "2025-01-01", 10**6)]
    )
    forecast_df = forecast.forecast_premiums(
        book.clean_payments, book.current_policies, date(2025, 1, 1), months=2
    )
    assert [row[2:] for row in collect_sorted_tuples(forecast_df)] == [
        (10**6, pytest.approx(310)),
        (0, pytest.approx(280)),
    ]


def assert_balanced(cells):
    for dimension in ("state", "product"):
        for level in {row[dimension] for row in cells}:
            level_cells = [row for row in cells if row[dimension] == level]
            assert len({row[f"{dimension}_factor"] for row in level_cells}) == 1
            assert column_to_array(level_cells, "fitted_claims").sum() == pytest.approx(
                column_to_array(level_cells, "claims").sum(), rel=0.001, abs=0.01
            )
    weighted_premiums = column_to_array(cells, "premiums") * column_to_array(
        cells, "state_factor"
    )
    assert np.allclose(
        weighted_premiums * column_to_array(cells, "product_factor"),
        column_to_array(cells, "fitted_claims"),
    )
    assert weighted_premiums.sum() == pytest.approx(
        column_to_array(cells, "premiums").sum()
    )


@pytest.mark.parametrize("book", ["sf0.001", "sf0.01", "awkward", "empty"])
def test_relativities_balance_every_state_and_product(spark, data, book):
    cells = records(queries.loss_ratio_relativities(spark, data[book]))
    totals_sql = """SELECT state, product, sum(total_premiums) AS premiums, sum(total_claims) AS claims
        FROM deduplicated_policy_performance WHERE total_premiums > 0 AND state || product NOTNULL GROUP BY ALL"""
    assert_same_rows(
        [dict(list(row.items())[:4]) for row in cells], run_sql(data[book], totals_sql)
    )
    assert_balanced(cells)


def generate_sparse_cells(seed):
    rng = random.Random(seed)
    pairs = rng.sample(
        [(state, product) for state in "ABCDEFGH" for product in "uvwxyz"], 18
    )
    return [
        (*pair, rng.choice([5, 100, 90_000]), rng.choice([0, 0, 7, 50_000]))
        for pair in pairs
    ]


@pytest.mark.parametrize(
    "cells",
    [
        [("A", "x", 100, 50), ("A", "y", 100, 0), ("B", "y", 100, 50)],
        generate_sparse_cells(1),
    ],
)
def test_relativities_balance_when_factors_diverge(spark, cells):
    rows = [
        (state, product, money(premiums), money(claims))
        for state, product, premiums, claims in cells
    ]
    mart_df = create_df(
        spark,
        "state string, product string, total_premiums decimal(28,2), total_claims decimal(28,2)",
        rows,
    )
    assert_balanced(records(relativities.fit_loss_ratio_relativities(mart_df)))


def test_injected_anomalous_claims_rank_first_with_expected_reasons(spark):
    policy_ids = [f"P{i}" for i in range(200)]
    payments = [
        payment(policy_id, payment_date)
        for policy_id in policy_ids[1:]
        for payment_date in ("2024-01-01", "2024-01-31", "2024-03-01")
    ]
    default_dates = dict(loss="2024-03-10", reported="2024-03-20")
    claims = [
        claim(policy_id, policy_id, **default_dates) for policy_id in policy_ids[3:]
    ] + [
        claim("never paid", "P0", **default_dates),
        claim("huge", "P1", **default_dates, amount=99_000),
        claim("foretold", "P2", "2024-03-10", "2024-02-01"),
        claim("flagged", "P2", amount=-1),
    ]
    book = create_book(spark, map(policy, policy_ids), payments, claims)
    ranking_df = suspicion.rank_suspicious_claims(
        book.current_claims, book.current_policies, book.clean_payments
    )
    ranked_rows = collect_sorted_tuples(ranking_df, "place", "claim_id", "main_reason")
    group_by_reason = {
        reason: group
        for group, reasons in suspicion.SIGNAL_GROUPS.items()
        for reason in reasons
    }
    top_claim_groups = {
        claim_id: group_by_reason[reason] for _, claim_id, reason in ranked_rows[:3]
    }
    assert top_claim_groups == {
        "never paid": "payment",
        "huge": "amount",
        "foretold": "timing",
    }
    assert len(ranked_rows) == 200
