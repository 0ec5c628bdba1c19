"""Tests for secret detection and redaction. All keys and passwords are fake."""

import hashlib
import math
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, inline

from coverbook.llm import queries
from coverbook.llm.randomness import (
    ALPHABETS,
    assess_randomness,
    compute_rejection_thresholds,
    looks_random,
)
from coverbook.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, records, collect_sorted_tuples

FAKE_SECRET = "q7Zr2LmX9vKd4TnB8sWy3HcJ6pFa"
STRUCTURED_NON_SECRETS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "getHttp2ResponseHeaderValueOrDefault",
    "MAXIMUM_RETRY_COUNT_FOR_UPLOADS",
    "usr/local/share/documentation/index",
    "state-of-the-art-language-models",
    "1000000000000000000000000",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Az9Az9Az9Az9Az9Az9Az9Az9Az9",
    "-" * 40,
]


def reference_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def tokens(spark, values):
    return create_df(spark, "token string", [(value,) for value in values])


@pytest.fixture(scope="module")
def jumbled() -> list[tuple]:
    rng = Random(10)
    fragments = [
        "token",
        "API_KEY",
        "ApiKey",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "\ufeff",
        "AKIA",
        FAKE_SECRET,
    ]
    fragments += ["0123abcd", "9f8e7d6c5b4a", "ABCDEFG", "x"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 60)))) for n in range(400)
    ]
    return [
        *rows,
        (400, "token=secret: abcdefghijklmnop"),
        (401, "é 0123456789abcdef " * 20_000),
        *edge_case_rows(),
    ]


def test_pattern_based_secrets_match_reference_regex(spark, jumbled):
    results = records(find_secrets(with_conflicting_columns(documents(spark, jumbled))))
    assert len(results) == len(jumbled)
    for row in results:
        spans = [tuple(span.values()) for span in row["secrets"]]
        assert [span for span in spans if span[0] != "random"] == reference_spans(
            row["text"]
        )


def test_redaction_replaces_exactly_the_detected_spans(spark, jumbled):
    docs_df = with_conflicting_columns(documents(spark, jumbled))
    for scanned_row, redacted_row in zip(
        records(find_secrets(docs_df)),
        records(redact_secrets(docs_df, "#")),
        strict=True,
    ):
        text = scanned_row["text"]
        clean_segments = []
        cursor = 0
        for span in scanned_row["secrets"]:
            clean_segments += (
                [text[cursor : span["start"]]] if span["start"] >= cursor else []
            )
            cursor = max(cursor, span["end"])
        assert redacted_row == scanned_row | {
            "secrets": "theirs",
            "text": text and "#".join([*clean_segments, text[cursor:]]),
        }


def test_detects_standalone_key_but_not_long_words(spark):
    rng = Random(11)
    words = [generate_text(rng, 12).replace(" ", "") for _ in range(300)]
    docs_df = documents(
        spark,
        [
            (1, f"😀 use {FAKE_SECRET} here"),
            (2, " ".join(STRUCTURED_NON_SECRETS + words)),
        ],
    )
    findings_df = (
        find_secrets(docs_df)
        .select("doc_id", inline("secrets"))
        .filter("kind = 'random'")
    )
    assert collect_sorted_tuples(findings_df) == [
        (1, "random", 6, 6 + len(FAKE_SECRET))
    ]
    assert not re.search("Exchange|Python", physical_plan(findings_df))


def test_detects_and_redacts_standalone_keys_of_16_to_19_characters(spark):
    # Fake keys in base32, base62 and upper-case hex.
    keys = [
        key[:size]
        for key in ("K5DW2RZB7MHXA3TQFN6", FAKE_SECRET, "9E3B07D5A1C8F4620BD")
        for size in range(16, 20)
    ]
    words = "responsibilities misunderstandings characteristically incomprehensibility"
    docs_df = documents(
        spark, list(enumerate([*(f"use {key} here" for key in keys), words]))
    )
    findings_df = find_secrets(docs_df).select("doc_id", inline("secrets"))
    assert collect_sorted_tuples(findings_df) == [
        (n, "random", 4, 4 + len(key)) for n, key in enumerate(keys)
    ]
    assert collect_sorted_tuples(
        redact_secrets(docs_df, "#"), "doc_id", "text"
    ) == list(enumerate(["use # here"] * len(keys) + [words]))


def test_random_key_p_values_are_calibrated_for_every_encoding(spark):
    rng = Random(12)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ALPHABETS.values()
        for size in (20, 64) * 300
    ]
    results = collect_sorted_tuples(
        tokens(spark, keys).select(inline(array(assess_randomness(col("token"))))),
        "encoding",
        "p_value",
    )
    for encoding in ALPHABETS:
        p_values = np.array([p for name, p in results if name == encoding])
        assert (
            len(p_values) > 300
            and np.mean(p_values < 0.01) < 0.03
            and 0.35 < np.median(p_values) < 0.75
        )


def test_rejection_counts_match_benjamini_hochberg(spark):
    rng = Random(13)
    skewed_alphabets = [ALPHABETS["base62"] + "a" * extra for extra in range(40)]
    values = {
        "".join(rng.choices(alphabet, k=size))
        for alphabet in skewed_alphabets
        for size in (20, 30, 60) * 5
    }
    candidates_df = tokens(spark, [*values, *[min(values)] * 500])
    is_random = looks_random(
        col("token"), compute_rejection_thresholds(candidates_df, 0.05)
    ).alias("passes")
    results = records(
        candidates_df.distinct().select(
            inline(array(assess_randomness(col("token")))), is_random
        )
    )
    assert 100 < sum(row["passes"] for row in results) < 500
    for stratum in {row["stratum"] for row in results}:
        stratum_rows = [row for row in results if row["stratum"] == stratum]
        rounded_p_values = sorted(
            10 ** (math.ceil(10 * math.log10(row["p_value"])) / 10)
            for row in stratum_rows
        )
        expected_rejections = max(
            (
                rank
                for rank, p in enumerate(rounded_p_values, 1)
                if p <= 0.05 * rank / len(stratum_rows)
            ),
            default=0,
        )
        assert sum(not row["passes"] for row in stratum_rows) == expected_rejections


def test_query_returns_digest_and_counts_of_pattern_based_spans(spark, data):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(data["sf0.01"], "documents")
    }
    findings = records(queries.secret_findings(spark, data["sf0.01"]))
    assert len(findings) == len(texts) and any(row["n_assign"] for row in findings)
    for row in findings:
        spans = reference_spans(texts[row["doc_id"]])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        assert spans or not row["spans"]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(find_secrets(documents(spark, [])))
        == collect_sorted_tuples(redact_secrets(documents(spark, [])))
        == []
    )


def test_randomness_is_assessed_over_entire_long_token(spark):
    blob = "".join(Random(14).choices(ALPHABETS["base64"], k=300_000))
    scanned_df = find_secrets(
        documents(spark, [(1, blob), (2, blob[:5000] + "Z" * 300_000)])
    )
    assert collect_sorted_tuples(
        scanned_df.select("doc_id", inline("secrets")).filter("kind = 'random'")
    ) == [(1, "random", 0, 300_000)]
