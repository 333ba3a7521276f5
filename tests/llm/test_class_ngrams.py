import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ludomart.llm import class_ngrams, exchange
from tests.llm.corpora import documents, split_words
from tests.support import assert_rows_equal, to_row_tuples

END = ""
ROLES = [f"{role}1 {role}2 {role}3 {role}4".split() for role in ("the", "cat", "runs")]


def sentence(rng):
    return " ".join(rng.choice(role) for role in ROLES * rng.randint(1, 3))


@pytest.fixture(scope="module")
def grammar_model(spark):
    rng = random.Random(0)
    docs_df = documents(spark, [(doc_id, sentence(rng)) for doc_id in range(300)])
    return class_ngrams.train(docs_df, classes=6, sweeps=5, pools=4)


@pytest.fixture(scope="module")
def odd_model(odd_docs):
    settings = {"clustered_words": 30, "pools": 8, "broadcast_words": 100}
    return class_ngrams.train(
        odd_docs.filter("lang != 'cc'"), classes=5, sweeps=1, **settings
    )


def get_word_classes(model, words):
    return model.classes[
        model.lexicon.look_up(pa.array(words, pa.string()))[1]
    ].tolist()


def test_move_gain_equals_log_likelihood_delta():
    bigrams = np.random.default_rng(0).integers(0, 9, (7, 7)).astype(float)
    bigrams += bigrams.T
    assignments = np.array([0, 1, 2, 1, 2, 3, 1])
    unit = 3

    def count_transitions(target):
        membership = np.eye(4)[np.where(np.arange(7) == unit, target, assignments)]
        return membership.T @ bigrams @ membership

    other_membership = np.eye(4)[assignments] * (np.arange(7) != unit)[:, None]
    context = (
        bigrams[unit] @ other_membership,
        bigrams[:, unit] @ other_membership,
        bigrams[unit, unit],
    )
    log_likelihoods = np.array(
        [exchange.log_likelihood(count_transitions(target)) for target in range(4)]
    )
    gains = exchange.move_gains(count_transitions(1), 1, *context)
    assert gains == pytest.approx(log_likelihoods - log_likelihoods[1])


def test_exchange_clustering_separates_parts_of_speech(grammar_model):
    classes_per_role = [set(get_word_classes(grammar_model, role)) for role in ROLES]
    assert sum(map(len, classes_per_role)) == len(set().union(*classes_per_role))


def test_shuffled_and_unknown_words_score_lower(spark, grammar_model):
    texts = [
        "the1 cat4 runs2 the3 cat1 runs1",
        "cat4 the1 the3 runs2 runs1 cat1",
        "a b c d e f",
    ]
    scores_df = class_ngrams.score(
        documents(spark, list(enumerate(texts))), grammar_model
    )
    fluent, shuffled, gibberish = scores_df.orderBy("doc_id").collect()
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score > max(shuffled.score, gibberish.score)
    assert fluent.perplexity < 5


def test_transitions_and_emissions_are_distributions(odd_model):
    assert (10**odd_model.transitions).sum(axis=-1) == pytest.approx(1)
    words, counts = zip(*to_row_tuples(odd_model.vocabulary))
    known_counts = np.bincount(get_word_classes(odd_model, words), counts, 5)
    known_counts[exchange.BOUNDARY] += odd_model.texts
    pool_classes = odd_model.classes[-8:]
    assert (known_counts <= odd_model.class_mass).all()
    assert (known_counts + odd_model.unknown_count <= odd_model.class_mass)[
        pool_classes
    ].all()


def test_scores_match_per_token_reference_implementation(odd_docs, odd_rows, odd_model):
    training_docs = [
        split_words(text) for _, text, lang, _ in odd_rows if lang not in (None, "cc")
    ]
    counts = Counter(token for words in training_docs for token in [*words, END])
    assert (odd_model.tokens, odd_model.distinct_tokens) == (
        counts.total(),
        len(counts),
    )

    def compute_expected_row(doc_id, words):
        tokens = [*words, END]
        classes = [0, 0, *get_word_classes(odd_model, words), 0]
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        score = sum(
            odd_model.transitions[tuple(classes[position : position + 3])]
            + math.log10(counts[token] or odd_model.unknown_count)
            - math.log10(odd_model.class_mass[classes[position + 2]])
            for position, token in enumerate(tokens)
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            base_score,
            float(score),
            float(10 ** (-score / len(tokens))),
        )

    scores_df = class_ngrams.score(odd_docs, odd_model)
    assert_rows_equal(
        scores_df,
        [
            compute_expected_row(doc_id, split_words(text))
            for doc_id, text, *_ in odd_rows
        ],
    )


def test_empty_corpus_model_has_no_known_tokens_and_finite_scores(no_docs, odd_docs):
    model = class_ngrams.train(no_docs, classes=3, pools=4)
    assert class_ngrams.score(no_docs, model).isEmpty()
    for row in class_ngrams.score(odd_docs, model).collect():
        assert (row.n_known, math.isfinite(row.score)) == (0, True)
