from importlib.resources import files
from random import Random

import duckdb
import pytest

from coverbook.llm import queries
from coverbook.llm.line_frequency import apply_quality_rules, with_text_metrics
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples

FOOTER = "Page 17 of 30 is brought to you by the friendly makers of this site"


@pytest.fixture(scope="module")
def site() -> list[tuple]:
    rng = Random(9)
    footer_variants = [FOOTER, FOOTER.upper(), f"  {FOOTER.replace('17', '25')}\r"]
    duplicate_text = generate_text(rng, 30)
    return [
        *[
            (
                n,
                f"{generate_text(rng, 20)}\n{footer_variants[n % 3]}\n\n{generate_text(rng, 5)}",
                "en",
                "big",
            )
            for n in range(11)
        ],
        (20, f"{FOOTER}\nhardly anything else", "en", "big"),
        (21, f"{FOOTER}\nhardly anything else", "en", "other"),
        *[(30 + n, duplicate_text, "en", "big") for n in range(40)],
        *[
            (70 + n, f"Home About\n{generate_text(rng, 20)}", "en", "small")
            for n in range(4)
        ],
    ]


def test_removes_boilerplate_per_host_and_preserves_duplicate_documents(spark, site):
    rows_by_id = {
        row["doc_id"]: row
        for row in records(apply_quality_rules(documents(spark, site)))
    }
    for doc_id in range(11):
        first, _, blank, last = rows_by_id[doc_id]["text"].split("\n")
        assert rows_by_id[doc_id]["clean_text"] == "\n".join([first, blank, last])
        assert (
            rows_by_id[doc_id]["removed_lines"],
            rows_by_id[doc_id]["n_removed_words"],
        ) == ([1], 15)
    assert [doc_id for doc_id, row in rows_by_id.items() if not row["kept"]] == [20]
    assert rows_by_id[20]["depleted"] and not rows_by_id[20]["base_failed"]
    assert all(
        rows_by_id[doc_id]["clean_text"] == rows_by_id[doc_id]["text"]
        for doc_id in (21, 30)
    )
    assert rows_by_id[70]["clean_text"] == rows_by_id[70]["text"].removeprefix(
        "Home About\n"
    )


def test_text_metrics_match_hand_computed_values(spark):
    text = "a b c d e f\n\na b c d e f\n \nç# <x>"
    metrics_df = with_text_metrics(documents(spark, [(1, text), (2, None)]))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert collect_sorted_tuples(metrics_df, *columns) == [
        (0, 0, 0, 0, 0),
        (14, 17, 3, 1, 12),
    ]


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, data, site, tmp_path, corpus):
    docs = documents(spark, site + edge_case_rows(2000) if corpus == "odd" else [])
    docs = (
        queries.read_table(spark, data["sf0.001"], "documents")
        if corpus == "sample"
        else docs
    )
    with_conflicting_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT doc_id, text, source FROM '{tmp_path}/*/*.parquet'"
        )
        result = connection.sql(
            files("coverbook.llm").joinpath("sql", "quality_verdicts.sql").read_text()
        )
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(records(queries.quality_verdicts(spark, str(tmp_path))), expected)


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result = apply_quality_rules(docs)
    input_columns = [
        "doc_id",
        "text",
        "source",
        "host",
        "digest",
        "_document",
        "`dotted.name`",
    ]
    assert collect_sorted_tuples(result, *input_columns) == collect_sorted_tuples(
        docs, *input_columns
    )
    assert all(
        clean_text == (text or "")
        for text, clean_text in collect_sorted_tuples(result, "text", "clean_text")
    )
