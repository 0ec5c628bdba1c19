"""Tests for the toxicity classifier. The insults are harmless made-up words."""

import math
from random import Random

import numpy as np
import pytest

from coverbook.llm import queries
from coverbook.llm.ftrl import Ftrl
from coverbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, records, collect_sorted_tuples

INSULTS = ["grobnik", "snarfle", "wuzzock"]


def marks(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model on synthetic documents.

    Toxic documents contain an insult or the skip-gram 'you <word> turnip'. Where clean documents
    contain those two words, they are far apart.
    """
    rng = Random(5)

    def build_text(doc_id: int) -> str:
        phrases = [
            rng.choice(INSULTS),
            f"you {generate_text(rng, 1)} turnip",
            f"turnip {generate_text(rng, 9)} you",
            "",
        ]
        return f"{generate_text(rng, rng.randint(0, 80))} {phrases[doc_id % 4]} {generate_text(rng, rng.randint(3, 80))}"

    docs_df = documents(
        spark,
        [(doc_id, build_text(doc_id)) for doc_id in range(600)] + edge_case_rows(2000),
    )
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(600)]
    edge_case_labels = [
        (800, 0),
        (801, 0),
        (890, 0),
        (900, 0),
        (900, 0),
        (None, 1),
        (803, None),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(marks(spark, labels + edge_case_labels)),
    )


def test_detects_toxic_words_and_skip_grams_at_any_position(spark, model):
    long_text = generate_text(Random(6), 100_000)
    toxic_texts = ["What a GROBNIK!", "you absolute turnip", f"{long_text} “snarfle”"]
    clean_texts = ["a turnip is good for you", "", long_text]
    scored_df = score_toxicity(
        documents(spark, list(enumerate(toxic_texts + clean_texts))), model
    )
    assert [
        predicted
        for _, predicted in collect_sorted_tuples(scored_df, "doc_id", "predicted")
    ] == [1, 1, 1, 0, 0, 0]
    assert "Exchange" not in physical_plan(scored_df)


def test_ambiguous_word_flags_short_text_but_not_long_text(spark):
    rng = Random(7)
    keywords = ["mudlark"] * 100 + ["grobnik"] * 100 + ["mudlark"] * 8 + [""] * 400
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_text(rng, 40)} {keyword}")
            for doc_id, keyword in enumerate(keywords)
        ],
    )
    fitted_model = fit_toxicity(
        docs_df,
        marks(spark, [(doc_id, int(doc_id < 200)) for doc_id in range(len(keywords))]),
    )
    texts = [
        f"{generate_text(rng, n_words)} {keyword}"
        for keyword in ("mudlark", "grobnik")
        for n_words in (20, 50_000)
    ]
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), fitted_model)
    assert [
        predicted
        for _, predicted in collect_sorted_tuples(scored_df, "doc_id", "predicted")
    ] == [1, 0, 1, 1]


def test_model_weights_are_sparse(model):
    assert len(INSULTS) < len(model.weights) < 100


def test_scores_edge_case_rows_and_preserves_clean_rows(spark, model):
    clean_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    assert all(
        0 <= score < 0.7
        for (score,) in collect_sorted_tuples(score_toxicity(clean_df, model), "score")
    )
    filtered_df = drop_toxic(
        clean_df.union(with_conflicting_columns(documents(spark, [(None, "wuzzock")]))),
        model,
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(clean_df)
    assert physical_plan(filtered_df).count("ArrowEvalPython") <= 2


def test_scores_default_to_one_half_without_training_examples(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    untrained_model = fit_toxicity(docs_df, marks(spark, []))
    assert (
        collect_sorted_tuples(
            score_toxicity(docs_df, untrained_model), "score", "predicted"
        )
        == [(0.5, 0)] * 2
    )
    empty_df = documents(spark, [])
    assert (
        collect_sorted_tuples(
            score_toxicity(empty_df, fit_toxicity(empty_df, marks(spark, [(1, 1)])))
        )
        == []
    )


def test_single_ftrl_update_matches_manual_calculation():
    # The gradients are -0.5 times the feature values. Only the second exceeds the L1 threshold in magnitude.
    learner = Ftrl(alpha=2, beta=1, l1=1, l2=0.5, dropout=0, epochs=1)
    weights = learner.fit([(np.array([0, 1]), np.array([1.0, 6.0]))], [1], 3, 0)
    assert weights.tolist() == pytest.approx(
        [0, (3 - 1) / ((1 + math.sqrt(9)) / 2 + 0.5), 0, 0]
    )


def test_query_is_accurate_on_held_out_documents(spark, data):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data["sf0.1"], "labels")}
    scores = records(queries.toxicity_scores(spark, data["sf0.1"]))
    labels_and_predictions = [
        (labels[row["doc_id"]], row["predicted"])
        for row in scores
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert labels_and_predictions.count((1, 1)) > 9 * labels_and_predictions.count(
        (1, 0)
    )
    assert labels_and_predictions.count((0, 0)) > 100 * labels_and_predictions.count(
        (0, 1)
    )


def test_held_out_labels_do_not_leak_into_training(spark, data, tmp_path):
    labels_df = queries.read_table(spark, data["sf0.001"], "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df["toxic"].bitwiseXOR(queries.held_out(3, 1).cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data['sf0.001']}/documents.parquet")
    flipped_label_scores, baseline_scores = (
        collect_sorted_tuples(queries.toxicity_scores(spark, data_dir))
        for data_dir in (str(tmp_path), data["sf0.001"])
    )
    assert flipped_label_scores == baseline_scores
