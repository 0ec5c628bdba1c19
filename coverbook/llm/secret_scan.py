"""Secret detection and redaction for strings that match known patterns and long tokens that look randomly generated.

Detection uses only row-level Spark expressions. The corpus is scanned twice, once to compute the thresholds of the
randomness tests and once to apply them, and only the distinct candidate tokens are shuffled.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    array_size,
    col,
    concat,
    decode,
    encode,
    explode_outer,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from coverbook.llm.expressions import let, cumulative_sum
from coverbook.llm.frames import coalesce_empty
from coverbook.llm.randomness import compute_rejection_thresholds, looks_random

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

FALSE_DISCOVERY_RATE = 0.01
PLACEHOLDER = "[REDACTED]"

# Patterns for credential assignments, cloud access keys, long hex strings and candidates for the randomness tests.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_CANDIDATE_PATTERN = r"(?<![\w+/-])[\w+/-]{16,}={0,2}"

_MIN_ASSIGNED_CHARS = 12


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a ``secrets`` array of each finding's ``kind``, ``start`` and ``end``, sorted by start, then ``KINDS`` order.

    Offsets are zero-based code point positions, and the end is exclusive. An assignment's span covers both name and
    value. Findings of the same kind never overlap, but different kinds can. Null or empty text has no findings, and
    duplicate rows each get their own. Pattern-based kinds are reported whether or not they look random. See
    ``compute_rejection_thresholds`` for ``false_discovery_rate``.

    Standalone tokens are tested for randomness only if they have at least 16 characters. On shorter tokens, the tests
    misclassify many words as keys.
    """
    return docs.withColumn("secrets", _find_secret_spans(docs, false_discovery_rate))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret in ``text`` with the placeholder, merging overlaps. Other rows, even nulls, are unchanged."""
    secrets = _find_secret_spans(docs, false_discovery_rate)
    return docs.withColumn(
        "text",
        let(secrets, lambda spans: _replace_spans(col("text"), spans, placeholder)),
    )


def _find_secret_spans(docs: DataFrame, false_discovery_rate: float) -> Column:
    tokens = docs.select(
        explode_outer(regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)).alias(
            "token"
        )
    )
    thresholds = compute_rejection_thresholds(tokens.dropna(), false_discovery_rate)

    def has_long_value(assignment: Column) -> Column:
        return (
            length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def resolve_kind(span: Column) -> Column:
        kind = lit(list(KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = concat(
        _spans("assign", _ASSIGNMENT_PATTERN, has_long_value),
        _spans("access", _ACCESS_KEY_PATTERN),
        _spans("hex", _HEX_PATTERN),
        _spans(
            "random", _CANDIDATE_PATTERN, lambda token: looks_random(token, thresholds)
        ),
    )
    return transform(sort_array(spans), resolve_kind)


def _spans(
    kind: str, pattern: str, predicate: Callable[[Column], Column] = isnotnull
) -> Column:
    """Return the ``start``, kind ``rank`` and ``end`` of each pattern match that satisfies the predicate.

    Spark has no function that returns all match offsets, so they are computed as a cumulative sum of match and gap
    lengths. Only texts with an accepted match are scanned again for the gaps.
    """
    rank = lit(KINDS.index(kind)).alias("rank")

    def evaluate_match(match: Column) -> Column:
        return struct(length(match).alias("size"), predicate(match).alias("accepted"))

    def build_span(match: Column, end: Column) -> Column:
        return when(
            match["accepted"],
            struct((end - match["size"]).alias("start"), rank, end.alias("end")),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(coalesce_empty(), pattern), 1, array_size(matches))
        ends = cumulative_sum(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["size"])
        )
        spans = array_compact(zip_with(matches, ends, build_span))
        return when(array_contains(matches["accepted"], True), spans).otherwise(array())

    return let(
        transform(
            regexp_extract_all(coalesce_empty(), lit(pattern), 0), evaluate_match
        ),
        locate_matches,
    )


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the spans by joining the gaps between them with the placeholder.

    Starts and ends are sorted independently, so each gap runs from an end to the next start. Gaps are sliced from
    UTF-32 bytes, because locating a code point in UTF-8 requires scanning from the beginning every time.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(spans["start"], length(text))

    def extract_gap(encoded: Column, start: Column, end: Column) -> Column:
        gap_bytes = concat(
            lit(BOM_UTF32_BE), substring(encoded, 4 * start + 1, 4 * (end - start))
        )
        return when(start <= end, decode(gap_bytes, "UTF-32"))

    def extract_gaps(encoded: Column) -> Column:
        return zip_with(
            gap_starts, gap_ends, lambda start, end: extract_gap(encoded, start, end)
        )

    redacted = array_join(let(encode(text, "UTF-32"), extract_gaps), placeholder)
    return when(array_size(spans) > 0, redacted).otherwise(text)
