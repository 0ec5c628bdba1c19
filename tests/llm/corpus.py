"""Helpers for building small test corpora."""

from random import Random

import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql.functions import lit

from tests.support import create_df

# Generate the same examples on every run, regardless of machine load.
deterministic_settings = settings(
    max_examples=500,
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing ly".split(),
    "de": "sch ein ung keit ich ach ge be ver ä ö ü tz pf zu".split(),
    "fr": "eau oi ment que é è ê ou ai elle eux ç le pa vi".split(),
    "ru": "про ст но ов ен ни ра ко по ть ль ый ая ск же".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two WORDS",
    "!!! ??? ...",
    "Ünï\xa0cödé İstanbul ΣΑΣ 😀 日本語の文章 \x00 \x1c \x85 end",
    "same line\nsame line\n\nsame line\r\n",
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted fingerprint component_id digest host line words shard rate row rows label draw identity first "
    "secrets spans token kept n_words lang_pred original payload member offset length _document _fields col pos"
).split()


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the given language's syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        full_rows,
    )


def edge_case_rows(long_text_words: int = 100_000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, duplicate rows and ids, and nulls in every column."""
    rng = Random(0)
    duplicate_row = (900, generate_text(rng, 40), "en", "site")
    return [
        *[
            (800 + index, text, "en", "site")
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ],
        (890, generate_text(rng, long_text_words), "en", "site"),
        duplicate_row,
        duplicate_row,
        (900, generate_text(rng, 40), None, None),
        (None, generate_text(rng, 40, "de"), "de", "site"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    """Add columns whose names need quoting or could collide with an operator's own columns."""
    return df.withColumns(
        {name: lit("theirs") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
