import random

import numpy as np
import pyarrow as pa
import pytest

from ludomart.llm import language_id
from tests.llm.corpora import SYLLABLES, documents, generate_text
from tests.support import get_executed_plan, to_row_tuples


def make_corpus(spark, seed, num_words):
    rng = random.Random(seed)
    rows = [
        (n, generate_text(rng, num_words, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def filters(spark):
    noisy_docs = documents(
        spark,
        [(0, generate_text(random.Random(0), 200, "bb"), "aa"), (1, "ka ko", None)],
    )
    return language_id.train(make_corpus(spark, 0, 50).union(noisy_docs))


def test_short_held_out_texts_are_identified_in_one_pass(spark, filters):
    identified = language_id.identify(make_corpus(spark, 1, 4), filters)
    assert identified.filter(
        "lang != lang_pred OR score < 0.8 OR margin < 0.5"
    ).isEmpty()
    plan = get_executed_plan(identified)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_edge_case_rows_are_preserved_and_texts_without_letters_are_undetermined(
    odd_docs, odd_rows
):
    identified = language_id.identify(odd_docs, language_id.train(odd_docs)).toArrow()
    assert len(identified) == len(odd_rows)
    for text, lang, score in to_row_tuples(identified, ["text", "lang_pred", "score"]):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_coverage_corrects_for_bloom_filter_false_positives(spark):
    rng = random.Random(0)

    def make_random_text(alphabet, num_words):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(num_words))

    rows = [
        (1, make_random_text("abcdefghijklm", 1500), "rich"),
        (2, make_random_text("xy", 50), "poor"),
    ]
    small_filters = language_id.train(
        documents(spark, rows), orders=(4,), slot_bits=12, hashes=1
    )
    assert (
        small_filters.false_positive_rates[1]
        > 0.7
        > 0.05
        > small_filters.false_positive_rates[0]
    )

    unseen = make_random_text("αβγδεζηθικλμ", 2000)
    coverage = small_filters.coverage(
        pa.array([unseen, f"{unseen} {make_random_text('xy', 1000)}", rows[0][1]])
    )
    assert coverage == pytest.approx(np.array([[0, 0], [1 / 3, 0], [0, 1]]), abs=0.2)


def test_supports_more_than_eight_languages(spark):
    rng = random.Random(0)
    alphabets = [
        [chr(0x4E00 + 8 * n + offset) for offset in range(8)] for n in range(19)
    ]
    rows = [
        (n, "".join(rng.choices(alphabet, k=300)), f"l{n}")
        for n, alphabet in enumerate(alphabets)
    ]
    docs = documents(spark, rows)
    identified = language_id.identify(docs, language_id.train(docs, slot_bits=16))
    assert identified.filter("lang = lang_pred AND score > 0.999").count() == 19


def test_empty_training_set_predicts_undetermined(no_docs, odd_docs):
    identified = language_id.identify(odd_docs, language_id.train(no_docs))
    assert set(to_row_tuples(identified, ["lang_pred", "score"])) == {("und", 0)}
