"""Randomness tests that distinguish generated keys from words and identifiers, using built-in Spark functions.

Each test's null hypothesis is that the token was drawn uniformly from the alphabet of its encoding. Keys pass all the
tests, while words, names and counters fail. Rejection thresholds come from the Benjamini-Hochberg procedure over the
whole corpus, stratified by encoding and length bucket because the tests have less power on short tokens.
"""

import math
import re
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_size,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log10,
    log2,
    map_from_arrays,
    position,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from coverbook.llm.expressions import let, total

# A token's encoding is the first of these alphabets that contains all its characters.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
}

_CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/")

# P-values are rounded up into log-scale buckets, ten per decade, so the corpus aggregates to a fixed-size histogram.
_STEPS_PER_DECADE = 10
_MIN_P_VALUE = 1e-30


def assess_randomness(token: Column) -> Column:
    """Return a struct of the token's ``encoding``, ``stratum`` and ``p_value``.

    The token must consist of at least two base64 characters, standard or URL-safe. The tests' p-values are combined
    with Simes' method, which allows for correlation between them.
    """

    def run_tests(token: Column, encoding: Column) -> Column:
        alphabet = _lookup_by_encoding(encoding, ALPHABETS)
        alphabet_size = F.length(alphabet).cast("double")
        length = F.length(token).cast("double")
        centred = transform(
            split(token, ""),
            lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
        )
        products = let(centred, _adjacent_products)
        uniformity_p = array(
            _symbol_uniformity_test(token, length, alphabet_size),
            _class_uniformity_test(token, length, encoding),
        )
        independence_p = let(
            products,
            lambda pairs: array(
                _runs_test(pairs), _serial_correlation_test(pairs, alphabet_size)
            ),
        )
        return struct(
            encoding.alias("encoding"),
            concat_ws("/", encoding, floor(2 * log2(length + 0.5))).alias("stratum"),
            let(concat(uniformity_p, independence_p), _simes_p_value).alias("p_value"),
        )

    normalized = translate(token, "-_=", "+/")
    return let(
        normalized,
        lambda token: let(
            _detect_encoding(token), lambda encoding: run_tests(token, encoding)
        ),
    )


def compute_rejection_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return, per stratum of ``token``, the lowest p-value bucket (``grade``) at which randomness is rejected.

    Higher buckets hold smaller p-values. The expected fraction of rejected tokens that are actually random is at most
    ``false_discovery_rate``. Each distinct token counts once. There are fewer than 500 strata, and those with no
    rejections are omitted.
    """
    results = (
        tokens.select("token")
        .distinct()
        .select(inline(array(assess_randomness(col("token")))))
    )
    counts = results.groupBy(
        "stratum", _bucket_p_value(col("p_value")).alias("grade")
    ).count()
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("grade")))
    ranked = counts.withColumn(
        "allowed", false_discovery_rate * rank / F.sum("count").over(stratum_window)
    )
    rejected = ranked.filter(
        F.pow(10, -col("grade") / _STEPS_PER_DECADE) <= col("allowed")
    )
    return dict(rejected.groupBy("stratum").agg(F.min("grade")).collect())


def looks_random(token: Column, thresholds: Mapping[str, int]) -> Column:
    """Return whether the token passes the randomness tests, given thresholds from ``compute_rejection_thresholds``."""
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"), lit(list(thresholds.values()))
    )
    return let(
        assess_randomness(token),
        lambda result: coalesce(
            _bucket_p_value(result["p_value"]) < threshold_map[result["stratum"]],
            lit(True),
        ),
    )


def _bucket_p_value(p_value: Column) -> Column:
    return floor(-_STEPS_PER_DECADE * log10(greatest(p_value, lit(_MIN_P_VALUE))))


def _detect_encoding(token: Column) -> Column:
    """Return the token's encoding. Letter-only tokens count as base62, so words aren't tested on a small alphabet."""
    candidates = [
        when(token.rlike(f"^[{re.escape(symbols)}]*+$"), name)
        for name, symbols in ALPHABETS.items()
    ]
    return coalesce(when(token.rlike("^[A-Za-z]*+$"), "base62"), *candidates)


def _lookup_by_encoding(encoding: Column, values: Mapping[str, object]) -> Column:
    return create_map(*[lit(part) for entry in values.items() for part in entry])[
        encoding
    ]


def _symbol_uniformity_test(token: Column, n: Column, k: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test over the alphabet's ``k`` symbols.

    A key has fewer characters than its alphabet, which skews the statistic. It is therefore evaluated against a
    chi-squared distribution matched to its exact mean, variance and skewness at length ``n``.
    """
    sum_squares = total(
        array_distinct(split(token, "")),
        lambda symbol: (n - F.length(replace(token, symbol))) ** 2,
    )
    centred_statistic = k / n * sum_squares - n - (k - 1)
    variance = 2 * (k - 1) * (n - 1) / n
    scale = 2 * n / (2 * n + k - 6)
    dof = variance * scale**2 / 2
    return _chi_squared_tail(dof + scale * centred_statistic, dof)


def _class_uniformity_test(token: Column, n: Column, encoding: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test over character classes, which has power even on short tokens."""
    class_probs = {
        name: [
            len(set(symbols) & set(char_class)) / len(symbols)
            for char_class in _CHARACTER_CLASSES
        ]
        for name, symbols in ALPHABETS.items()
    }
    observed = array(
        *[
            n - F.length(translate(token, char_class, ""))
            for char_class in _CHARACTER_CLASSES
        ]
    )
    terms = zip_with(
        observed,
        _lookup_by_encoding(encoding, class_probs),
        lambda count, p: try_divide((count - n * p) ** 2, n * p),
    )
    return let(
        array_compact(terms),
        lambda terms: _chi_squared_tail(
            total(terms), greatest(array_size(terms) - 1, lit(1))
        ),
    )


def _adjacent_products(values: Column) -> Column:
    n_pairs = array_size(values) - 1
    return zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, 2, n_pairs),
        lambda left, right: left * right,
    )


def _runs_test(products: Column) -> Column:
    """Return the p-value of a runs test on the upper and lower halves of the alphabet.

    In a random token, each character ends a run with probability 1/2.
    """
    n_transitions = array_size(F.filter(products, lambda product: product < 0))
    n_pairs = array_size(products)
    return 2 * _normal_tail((F.abs(2 * n_transitions - n_pairs) - 1) / sqrt(n_pairs))


def _serial_correlation_test(products: Column, k: Column) -> Column:
    """Return the p-value for the correlation between the alphabet positions of adjacent characters."""
    return 2 * _normal_tail(
        F.abs(total(products)) / ((k**2 - 1) / 12 * sqrt(array_size(products)))
    )


def _simes_p_value(p_values: Column) -> Column:
    adjusted = transform(
        sort_array(p_values), lambda p, index: p * array_size(p_values) / (index + 1)
    )
    return least(array_min(adjusted), lit(1.0))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Compute the chi-squared survival function with the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z: Column) -> Column:
    """Compute the standard normal survival function with the Börjesson-Sundberg approximation.

    The relative error stays below 0.3% far into the tail.
    """

    def approximate_tail(z: Column) -> Column:
        tail_prob = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)
