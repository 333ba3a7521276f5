import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ludomart.llm import toxicity
from ludomart.llm.string_kernel import (
    KernelMachine,
    MarginCache,
    SubsequenceKernel,
    fit_machine,
)
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows_equal, to_row_tuples

# The insults and their obfuscated variants are synthetic test data.
INSULTS = ["blockhead", "nitwit", "dunderpate"]
OBFUSCATED_INSULTS = [
    "NITWIT!!",
    "nitxwit",
    "bloockhead",
    "dundrpate",
    "n.i.t.w.i.t",
    "n i t w i t",
]


def reference_kernel(kernel, a, b):
    def get_subsequence_weights(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                skips := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_skips:
                weights["".join(padded[i] for i in indices)] += kernel.decay**skips
        return weights

    a, b = get_subsequence_weights(a), get_subsequence_weights(b)
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return (
        sum(a[subseq] * b[subseq] for subseq in a) / norm_product if norm_product else 0
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(0), []
    for i in range(300):
        sentences = [generate_text(rng, 8) for _ in range(4)]
        if is_toxic := i % 6 == 0:
            sentences[2] = (
                f"{generate_text(rng, 3)} {rng.choice(INSULTS)} {generate_text(rng, 3)}"
            )
        elif i % 6 == 1:
            sentences[0] += " block the head under wit"
        rows.append({"text": ". ".join(sentences), "toxic": is_toxic})
    duplicated_text = f"{rows[0]['text']}. A zeppelin. {generate_text(rng, 300)}"
    rows += [{"text": f"{duplicated_text} {i}", "toxic": True} for i in range(30)]
    rows += [{"text": None, "toxic": True}, {"text": "nitwit", "toxic": None}]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(2)


@pytest.fixture(scope="module")
def sentences(labelled):
    return toxicity.label_sentences(labelled)


@pytest.fixture(scope="module")
def machine(sentences):
    return toxicity.train(sentences, landmarks=64, clean_words_per_fit=100, fits=3)


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(4, 7, 0.5)])
def test_kernel_matches_reference_implementation(kernel):
    words = ["cat", "cart", "banana", "bandana", "aaaa", "żółw", "a", ""]
    expected = [[reference_kernel(kernel, a, b) for b in words[:5]] for a in words]
    actual = kernel.matrix(pa.array(words), pa.array(words[:5]))
    assert actual == pytest.approx(np.array(expected), abs=1e-6)


def test_fit_finds_optimal_kernel_expansion_over_landmarks():
    words = pa.array([*INSULTS, "block", "within", "pate", "under", "head"])
    costs = np.array([100.0] * 3 + [-100.0] * 5)
    model = fit_machine(SubsequenceKernel(), words, costs, words[:6])
    kernel_matrix = model.kernel.matrix(words, model.landmarks)
    margins = kernel_matrix @ model.coefficients + model.bias
    assert model.margins(words) == pytest.approx(margins, abs=1e-5)
    assert (np.sign(margins) == np.sign(costs)).all()

    # At the minimum, the gradients of the loss and the regulariser cancel out.
    weighted_slack = costs * np.maximum(1 - np.sign(costs) * margins, 0)
    assert weighted_slack @ kernel_matrix == pytest.approx(
        kernel_matrix[:6] @ model.coefficients, abs=1e-3
    )


@pytest.mark.parametrize("capacity", [0, 40, 1000])
def test_cached_margins_match_model_margins(capacity):
    model = KernelMachine(
        SubsequenceKernel(), pa.array(INSULTS), np.array([1.0, 2.0, 3.0]), -1.0
    )
    cache = MarginCache(model, capacity)
    for batch in (
        ["wit", "head", "wit"],
        [],
        [*OBFUSCATED_INSULTS, "head"],
        ["nitxwit", "wit"],
        INSULTS,
    ):
        words = pa.array(batch, pa.string())
        assert cache.margins(words).tolist() == model.margins(words).tolist()


def test_spaced_letters_are_joined_within_a_text_only():
    words, word_indices, _ = toxicity.extract_normalized_words(
        pa.array(["So, n i t", None, "w i t! A b"])
    )
    assert words.take(word_indices).to_pylist() == "so nit i t witab i t a b".split()


def test_only_the_sentences_with_an_insult_are_labelled_toxic(sentences):
    for text, is_toxic in to_row_tuples(sentences):
        assert is_toxic == any(insult in text for insult in INSULTS)
    assert sentences.filter("toxic").count() == 80


def test_detects_obfuscated_insults_in_long_texts(spark, machine):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(rng, 20_000)} {word} ka"
        for word in INSULTS + OBFUSCATED_INSULTS
    ]
    clean = [generate_text(rng, 20_000), "A zeppelin.", "block the head under wit"]
    scored = toxicity.score(documents(spark, list(enumerate(toxic + clean))), machine)
    expected = [1] * len(toxic) + [0] * len(clean)
    assert_rows_equal(
        to_row_tuples(scored, ["doc_id", "predicted"]), enumerate(expected)
    )


def test_generalizes_from_rare_insult_variants_with_shared_stem(spark):
    rng = random.Random(3)
    suffixes = "ed ing er est ish ly dom ful".split()
    rows = [(generate_text(rng, 30), False) for _ in range(100)]
    rows += [(f"{generate_text(rng, 29)} nitwit{suffix}", True) for suffix in suffixes]
    texts = spark.createDataFrame(rows, "text string, toxic boolean").coalesce(2)
    model = toxicity.train(toxicity.label_sentences(texts), landmarks=64, fits=1)
    docs = documents(spark, [(1, "ka nitwitoid ko"), (2, generate_text(rng, 500))])
    assert to_row_tuples(toxicity.drop_toxic(docs, model), ["doc_id"]) == [(2,)]


def test_calibrated_model_flags_borderline_word_in_short_but_not_long_text(spark):
    rng = random.Random(4)
    words = pa.array(["nitwit", "beggar"])
    model = toxicity.Classifier(
        KernelMachine(SubsequenceKernel(), words, np.array([2, 1.5]), -1.0)
    )
    rows = [
        (f"{generate_text(rng, 1000)} beggar", False),
        (f"{generate_text(rng, 20)} beggar", True),
    ] * 20
    rows += [
        (generate_text(rng, 20), False),
        (None, True),
        ("", False),
        ("beggar", None),
    ] * 20
    texts = spark.createDataFrame(rows, "text string, toxic boolean").coalesce(2)
    calibrated = toxicity.calibrate(model, texts)
    long_text = generate_text(rng, 5000)

    cases = [
        f"{long_text} beggar",
        "ka beggar",
        long_text + " beggar" * 60,
        f"{long_text} nitwit",
    ]
    docs = documents(spark, list(enumerate([*cases, None])))
    assert_rows_equal(toxicity.drop_toxic(docs, model).select("doc_id"), [(4,)])
    assert_rows_equal(
        toxicity.drop_toxic(docs, calibrated).select("doc_id"), [(0,), (4,)]
    )
    assert toxicity.calibrate(model, texts.limit(0)).pooling == model.pooling


def test_edge_case_rows_are_non_toxic_and_columns_are_preserved(
    odd_docs, odd_rows, machine
):
    toxic_doc = odd_docs.limit(1).withColumn("text", lit("x" * 10**5 + " nitwit"))
    filtered = toxicity.drop_toxic(odd_docs.union(toxic_doc), machine).toArrow()
    assert filtered.column_names == odd_docs.columns
    assert_rows_equal(
        to_row_tuples(filtered, ["doc_id", "text", "lang", "source"]), odd_rows
    )

    empty_text_scores = toxicity.score(
        odd_docs.filter("coalesce(n_chars, 0) = 0"), machine
    )
    assert set(to_row_tuples(empty_text_scores, ["score", "predicted"])) == {(0, 0)}


def test_sample_is_capped_per_label_and_handles_conflicting_or_null_labels(
    spark, odd_docs
):
    labels = [
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
        *[(doc_id, 0) for doc_id in range(10, 30)],
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    sample = toxicity.labelled_sample(odd_docs, labels, per_label=5)
    assert_rows_equal(sample.groupBy("toxic").count(), [(True, 1), (False, 5)])


def test_model_trained_without_toxic_sentences_flags_nothing(spark, sentences):
    model = toxicity.train(sentences.filter("NOT toxic"))
    assert toxicity.drop_toxic(documents(spark, [(1, "nitwit")]), model).count() == 1
