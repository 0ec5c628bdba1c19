import re
from random import Random

import numpy as np
import pytest

from coverbook.llm import queries
from coverbook.llm.domains import fit_domains
from coverbook.llm.mixing import fit_mixture, mix, build_mixing_plan
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, records, collect_sorted_tuples

DOMAIN_LANGUAGES = {"web": "en", "books": "de", "papers": "ru"}
EQUAL_WEIGHTS = dict.fromkeys(DOMAIN_LANGUAGES, 1.0)


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus skewed toward one source, plus many mixed-language documents with a null source."""
    rng = Random(14)
    sources = ["web"] * 700 + ["books"] * 200 + ["papers"] * 100
    rows = [
        (n, generate_text(rng, rng.randint(20, 60), DOMAIN_LANGUAGES[name]), None, name)
        for n, name in enumerate(sources)
    ]
    mixed_texts = [
        f"{generate_text(rng, 20)} {generate_text(rng, rng.randint(15, 25), 'de')}"
        for _ in range(300)
    ]
    return documents(
        spark,
        rows + [(1000 + n, text, None, None) for n, text in enumerate(mixed_texts)],
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_domains(docs, "source")


def domain_tokens(plan: list[dict], weight_column: str) -> dict[str, float]:
    domains = dict(plan[0]["membership"])
    return {
        name: sum(
            row[weight_column] * row["n_tokens"] * dict(row["membership"])[name]
            for row in plan
        )
        for name in domains
    }


def test_expected_and_sampled_token_counts_match_targets(docs, model):
    mixture = fit_mixture(docs, model, EQUAL_WEIGHTS, total_tokens=45_000, max_rate=5)
    plan_df = build_mixing_plan(docs, mixture)
    plan = records(plan_df)
    assert all(
        dict(row["membership"])[row["source"]] > 0.99 for row in plan if row["source"]
    )
    assert sum(0.1 < dict(row["membership"])["web"] < 0.9 for row in plan) > 30
    assert all(
        0 <= row["rate"] <= 5 and abs(row["n_copies"] - row["rate"]) < 1 for row in plan
    )
    assert domain_tokens(plan, "rate") == pytest.approx(
        dict.fromkeys(DOMAIN_LANGUAGES, 15_000), rel=1e-3
    )
    assert domain_tokens(plan, "n_copies") == pytest.approx(
        dict.fromkeys(DOMAIN_LANGUAGES, 15_000), rel=0.1
    )
    assert not re.search("Python|Cartesian|NestedLoop", physical_plan(plan_df))

    mixed_df = mix(docs.repartition(5), mixture)
    assert mixed_df.columns == docs.columns
    assert collect_sorted_tuples(mixed_df, "doc_id") == sorted(
        (row["doc_id"],) for row in plan for _ in range(row["n_copies"])
    )


def test_infeasible_targets_warn_and_return_least_squares_optimum(docs, model, caplog):
    mixture = fit_mixture(docs, model, EQUAL_WEIGHTS, total_tokens=45_000, max_rate=1)
    assert "instead of" in caplog.text
    plan = records(build_mixing_plan(docs, mixture))
    token_matrix = np.array(
        [[row["n_tokens"] * share for _, share in row["membership"]] for row in plan]
    )
    available_tokens = token_matrix.sum(axis=0)
    rates = np.zeros(len(plan))
    for _ in range(3000):
        residuals = (rates @ token_matrix - 15_000) / available_tokens
        rates = np.clip(
            rates - token_matrix @ residuals / token_matrix.sum(axis=1), 0, 1
        )
    assert list(mixture.expected.values()) == pytest.approx(
        rates @ token_matrix, rel=5e-3
    )


def test_defaults_do_not_upsample_and_preserve_unlisted_domain_shares(docs, model):
    plan = records(
        build_mixing_plan(
            docs, fit_mixture(docs, model, {"web": 1, "books": 1, "absent": 5})
        )
    )
    before = domain_tokens([row | {"rate": 1} for row in plan], "rate")
    after = domain_tokens(plan, "rate")
    assert (
        max(row["n_copies"] for row in plan) == 1
        and max(row["rate"] for row in plan) > 0.95
    )
    assert after["web"] == pytest.approx(after["books"], rel=1e-3)
    assert after["papers"] / sum(after.values()) == pytest.approx(
        before["papers"] / sum(before.values()), rel=1e-2
    )


def test_edge_case_rows_are_counted_once_and_upsampled_unchanged(spark):
    df = with_conflicting_columns(documents(spark, edge_case_rows()))
    n_words = sum(len(row[1].encode().split()) for row in edge_case_rows() if row[1])
    mixture = fit_mixture(
        df, fit_domains(df, "lang"), {}, total_tokens=2 * n_words, max_rate=3
    )
    assert [
        rate
        for (rate,) in collect_sorted_tuples(build_mixing_plan(df, mixture), "rate")
    ] == pytest.approx([2] * len(edge_case_rows()))
    assert collect_sorted_tuples(mix(df, mixture)) == collect_sorted_tuples(
        df.union(df)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "no language known", None)], [(1, "", "en"), (2, None, "de")]]
)
def test_keeps_all_rows_without_training_data(spark, rows):
    docs = documents(spark, rows)
    mixture = fit_mixture(docs, fit_domains(docs, "lang"), EQUAL_WEIGHTS)
    assert collect_sorted_tuples(mix(docs, mixture)) == collect_sorted_tuples(docs)
    assert collect_sorted_tuples(build_mixing_plan(docs, mixture), "rate") == [
        (1.0,)
    ] * len(rows)


def test_query_matches_default_target_weights(spark, data):
    tokens = domain_tokens(records(queries.mixing_rates(spark, data["sf0.01"])), "rate")
    shares = {
        name: n_tokens / sum(tokens.values()) for name, n_tokens in tokens.items()
    }
    assert shares == pytest.approx(queries.TARGET_WEIGHTS, abs=1e-3)
