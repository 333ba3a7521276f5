import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ludomart.llm import runs, words
from tests.llm.corpora import split_words


@given(st.lists(st.none() | st.text("ab \t\n\x0b\x1f\xa0é", max_size=8), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    actual = runs.to_list_array(*words.split_words(pa.array(["skipped", *texts])[1:]))
    assert actual.to_pylist() == [split_words(text) for text in texts]


@given(st.lists(st.integers(1, 12)), st.integers(1, 5), st.integers(1, 9))
def test_rebatching_preserves_runs_across_batch_boundaries(
    run_lengths, batch_rows, target_rows
):
    table = pa.table(
        {
            "position": pa.array(
                [n for length in run_lengths for n in range(length)], pa.int32()
            )
        }
    )
    rebatched = runs.rebatch_by_run(table.to_batches(batch_rows), target_rows)
    assert [
        length for _, offsets in rebatched for length in np.diff(offsets)
    ] == run_lengths


def test_out_of_order_run_raises():
    with pytest.raises(RuntimeError, match="in order"):
        list(runs.rebatch_by_run([pa.record_batch({"position": [0, 2, 1]})], 10))


def test_frequency_split_caps_broadcast_vocabulary_and_keeps_remaining_words(spark):
    counts = {"the": 90, "of": 40, "tie": 9, "tied": 9, "once": 1, "long" * 20: 1000}
    counts_df = spark.createDataFrame(
        pa.table({"word": list(counts), "count": list(counts.values())})
    )
    frequent, remaining = words.split_by_frequency(counts_df, 3)
    assert frequent["word"].to_pylist() == ["the", "of"]
    assert {row.word for row in remaining.collect()} == set(counts) - {"the", "of"}
