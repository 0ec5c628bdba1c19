from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from coverbook.llm.examples import MAX_LABELS, sample_balanced, collect_texts
from coverbook.llm.expressions import cumulative_sum
from coverbook.llm.words import Words
from tests.llm.corpus import deterministic_settings
from tests.support import create_df, records, collect_sorted_tuples


@deterministic_settings
@given(
    st.lists(
        st.lists(st.text("abÉéß7ж", min_size=1, max_size=4), max_size=6),
        min_size=1,
        max_size=5,
    )
)
def test_word_hashes_match_iff_lowercase_words_match(texts):
    words = Words([", ".join(text) for text in texts])
    lowercase_words = [word.lower() for text in texts for word in text]
    assert words.bounds.tolist() == list(accumulate(map(len, texts), initial=0))
    assert words.lengths.tolist() == list(map(len, lowercase_words))
    assert (
        len(set(zip(lowercase_words, words.hashes())))
        == len(set(lowercase_words))
        == len(set(words.hashes()))
    )


def test_prefix_hash_matches_hash_of_truncated_word():
    prefix_hashes = Words(["walking walked walk"]).hashes(4)
    assert set(prefix_hashes) == set(Words(["walk"]).hashes())


def test_cumulative_sum_across_block_boundaries(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 127, 128, 129, 1000)]
    df = create_df(spark, "v array<int>", [(values,) for values in arrays])
    actual = records(df.select(cumulative_sum(col("v")).alias("sums")))
    assert [row["sums"] for row in actual] == [
        list(accumulate(values)) for values in arrays
    ]


def test_samples_are_bounded_balanced_and_deterministic(spark):
    rows = [(f"text {n}", "rare" if n % 20 == 0 else "common") for n in range(4000)]
    labelled_df = create_df(
        spark,
        "text string, label string",
        rows + [rows[1]] * 2000 + [("no label", None)],
    )
    sample = sample_balanced(labelled_df, 200, seed=1)
    counts = Counter(label for _, label, _ in collect_sorted_tuples(sample))
    assert (
        counts.total() <= 200
        and set(counts) == {"rare", "common"}
        and min(counts.values()) > 65
    )
    assert collect_sorted_tuples(sample) == collect_sorted_tuples(
        sample_balanced(labelled_df.repartition(7), 200, seed=1)
    )

    texts, _ = collect_texts(sample, max_chars=100)
    assert 100 <= len("".join(texts)) < 110


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="different labels"):
        sample_balanced(spark.range(MAX_LABELS + 1).toDF("label"), 10, seed=0)
