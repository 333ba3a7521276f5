import math
from collections import Counter

import numpy as np
import pytest

from ludomart.llm import mixing
from ludomart.runtime.session import temporary_settings
from tests.llm.corpora import documents
from tests.support import assert_rows_equal, to_row_tuples


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 12_000 + ["books"] * 3000 + [None] * 1000 + ["spam"] * 500
    texts = {"books": "x" * 40}
    rows = [
        (n, texts.get(source, "x" * 10), None, source)
        for n, source in enumerate(sources)
    ]
    return documents(spark, rows)


def test_repetition_rate_is_target_size_over_actual_size(spark):
    rows = [
        (1, "aaaa", None, "a"),
        (2, "é", None, None),
        (3, None, None, "b"),
        (4, "c", None, "c"),
    ]
    weights = {"a": 1, None: 3, "b": 5, "absent": 7}
    rates = mixing.repetition_rates(
        mixing.source_sizes(documents(spark, rows)), weights, total=16
    )
    expected = [("a", 0.25, 1.0), (None, 0.75, 6.0), ("b", 0.0, 0.0), ("c", 0.0, 0.0)]
    assert_rows_equal(rates.select("source", "target_share", "rate"), expected)


def test_source_shares_match_weights_with_poisson_copy_counts(docs):
    weights = {"web": 0.2, "books": 0.7, None: 0.1}
    mixture = mixing.mix(docs, weights, total=300_000).toPandas()
    shares = mixture.groupby(mixture.source.fillna("")).n_chars.sum() / 300_000
    assert shares.to_dict() == pytest.approx(
        {"web": 0.2, "books": 0.7, "": 0.1}, rel=0.05
    )

    copy_counts = Counter(mixture.doc_id[mixture.source == "books"])
    observed_pmf = (
        np.bincount([copy_counts[n] for n in range(12_000, 15_000)])[:5] / 3000
    )
    poisson_pmf = [
        math.exp(-1.75) * 1.75**count / math.factorial(count) for count in range(5)
    ]
    assert observed_pmf == pytest.approx(poisson_pmf, abs=0.025)
    assert not mixture.duplicated(["doc_id", "copy"]).any()


def test_high_rate_preserves_poisson_mean_and_variance(docs):
    subset = docs.where("doc_id < 200")
    mixture = mixing.mix(subset, {"web": 1}, total=200 * 10 * 1000)
    counts = np.array(
        [count for _, count in to_row_tuples(mixture.groupBy("doc_id").count())]
    )
    assert counts.mean() == pytest.approx(1000, rel=0.01)
    assert counts.var() == pytest.approx(1000, rel=0.3)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, docs):
    def get_shuffle_order(df, seed):
        mixture = mixing.mix(df, mixing.temperature_weights(2), seed=seed)
        return to_row_tuples(mixture, ["shuffle_key", "doc_id"])

    order = get_shuffle_order(docs, 1)
    assert order == sorted(order) != get_shuffle_order(docs, 2)
    assert (
        abs(np.corrcoef([doc_id for _, doc_id in order], range(len(order)))[0, 1])
        < 0.03
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_shuffle_order(docs.repartition(5), 1) == order


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_steps", [0, 10**6])
def test_edge_case_rows_are_copied_unchanged(
    odd_docs, odd_rows, monkeypatch, broadcast_steps
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_STEPS", broadcast_steps)
    mixture = mixing.mix(
        odd_docs, mixing.temperature_weights(1), 10**7, numbered=False
    ).toArrow()
    assert mixture.column_names == odd_docs.columns
    assert set(to_row_tuples(mixture, ["doc_id", "text", "lang", "source"])) == set(
        odd_rows
    )
    assert set(to_row_tuples(mixture, ["copy", "draw", "rate"])) == {
        ("copy", "draw", "rate")
    }


def test_empty_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mixing.mix(docs, {}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix(docs, {"web": -1})
