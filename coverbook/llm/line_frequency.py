"""Quality rules: remove boilerplate lines repeated across a host's documents, and flag documents with too little left.

Only line hashes are shuffled for counting. Counts are partially aggregated within each task, so a skewed host or line,
even one in a third of all documents, costs no more than any other.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    inline_outer,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from coverbook.llm.batches import map_texts
from coverbook.llm.expressions import let
from coverbook.llm.frames import (
    join_to_documents,
    coalesce_empty,
    text_digest,
    with_struct_fields,
)
from coverbook.operators.joins import lookup_join
from coverbook.storage.scratch import pin

_WINDOW_WORDS = 5
_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``max_line_documents`` of its host's documents. To catch templates
    on small hosts, it also qualifies if it appears in more than ``max_line_share`` of them and in at least
    ``min_line_documents``.

    A document needs ``min_words`` words, both before and after boilerplate removal. At most ``max_repeat_percent``
    of its words may be in repeated passages, and at most ``max_removed_percent`` in boilerplate.
    """

    max_line_documents: int = 10
    max_line_share: float = 0.5
    min_line_documents: int = 4
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_percent: int = 80


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the metrics from ``with_text_metrics``, the cleaned text and the quality flags to every row.

    ``clean_text`` is the text without boilerplate. ``removed_lines`` holds the zero-based indices of the removed lines,
    and ``n_removed_lines`` and ``n_removed_words`` count what was removed. ``base_failed`` flags a text that is too
    short or repetitive before cleaning, ``depleted`` one that loses too many words, and ``kept`` one that is neither.

    Lines are compared after lowercasing and normalizing digits and whitespace. Documents with identical text count
    once, so duplicate rows and exact copies aren't mistaken for boilerplate; they are left to deduplication.
    Null hosts are grouped as one host. A null text is treated as empty and fails.
    """
    join_keys = {"host": xxhash64(host), "digest": text_digest()}
    lines_df = pin(_explode_hashed_lines(docs, join_keys))
    removals_df = (
        lookup_join(
            lines_df,
            pin(_find_boilerplate_lines(lines_df, rules)),
            ["host", "line"],
            "semi",
        )
        .groupBy(*join_keys)
        .agg(collect_set(struct("place", "words")).alias("removed"))
        .select(
            *join_keys,
            sort_array("removed.place").alias("removed_lines"),
            aggregate(
                "removed.words", lit(0).cast("long"), lambda acc, n: acc + n
            ).alias("n_removed_words"),
        )
    )
    metrics_df = join_to_documents(
        with_text_metrics(docs), removals_df, **join_keys
    ).fillna({"n_removed_words": 0})

    n_words = col("n_words")
    n_removed = col("n_removed_words")
    removed_lines = coalesce("removed_lines", array())
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_words - n_removed < rules.min_words)
        | (100 * n_removed > rules.max_removed_percent * n_words)
    )
    return metrics_df.withColumns(
        {
            "removed_lines": removed_lines,
            "n_removed_lines": array_size(removed_lines).cast("long"),
            "clean_text": _remove_lines(coalesce_empty(), removed_lines),
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add metrics computed from each row's full text. Words are split on ASCII whitespace, and a null text has none.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by 5-grams that occur more than once.
    """
    return with_struct_fields(
        docs,
        map_texts(
            "text",
            lambda texts: [_compute_text_metrics(text) for text in texts],
            _METRICS_SCHEMA,
        ),
    )


def _compute_text_metrics(text: str) -> tuple[int, int, int, int, int]:
    encoded = text.encode()
    words = encoded.split()
    n_whitespace = len(encoded) - sum(map(len, words))
    n_symbols = len(encoded) - len(encoded.translate(None, _SYMBOLS))
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*[words[start:] for start in range(_WINDOW_WORDS)]))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return _WINDOW_WORDS + sum(
        min(next_start - start, _WINDOW_WORDS)
        for start, next_start in zip(starts, starts[1:])
    )


def _explode_hashed_lines(docs: DataFrame, join_keys: dict[str, Column]) -> DataFrame:
    """Return one narrow row per line, with its document keys, zero-based index, hash and word count."""

    def hash_line(line: Column, index: Column) -> Column:
        def build_struct(words: Column) -> Column:
            return struct(
                index.alias("place"),
                xxhash64(words).alias("line"),
                array_size(words).alias("words"),
            )

        return let(
            array_remove(split(regexp_replace(lower(line), "[1-9]", "0"), r"\s"), ""),
            build_struct,
        )

    key_cols = [key.alias(name) for name, key in join_keys.items()]
    lines_df = docs.select(
        *key_cols, transform(split(coalesce_empty(), "\n"), hash_line).alias("lines")
    )
    return lines_df.select(*join_keys, inline_outer("lines"))


def _find_boilerplate_lines(lines_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the (host, line) pairs whose document frequency exceeds the boilerplate thresholds."""
    non_blank_df = lines_df.filter(col("words") > 0)
    host_counts_df = non_blank_df.groupBy("host").agg(
        count_distinct("digest").alias("host_documents")
    )
    line_counts_df = non_blank_df.groupBy("host", "line").agg(
        count_distinct("digest").alias("documents")
    )
    doc_count = col("documents")
    exceeds_max_docs = doc_count > rules.max_line_documents
    meets_min_docs = doc_count >= rules.min_line_documents
    candidates_df = lookup_join(
        line_counts_df.filter(exceeds_max_docs | meets_min_docs),
        host_counts_df,
        ["host"],
        "inner",
    )
    exceeds_max_share = meets_min_docs & (
        doc_count > rules.max_line_share * col("host_documents")
    )
    return candidates_df.filter(exceeds_max_docs | exceeds_max_share).select(
        "host", "line"
    )


def _remove_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at ``indices``, which must be sorted, by joining the slices between them."""

    def get_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(indices, -1)
        upper_bounds = array_append(indices, array_size(lines))
        return flatten(
            zip_with(
                lower_bounds,
                upper_bounds,
                lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
            )
        )

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")
