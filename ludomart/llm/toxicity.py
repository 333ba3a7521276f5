"""Toxicity classification with a string-kernel SVM trained on labelled sentences.

A single insult makes a sentence toxic, so margins are max-pooled from words to sentences and from
sentences to texts. Training uses multiple-instance learning: it alternates between fitting the
SVM and selecting one word as the positive example for each toxic sentence (Andrews, Tsochantaridis
and Hofmann, 2002). The model cannot detect toxicity that no single word expresses.

Some insults also have harmless uses, which long texts are likely to contain. `calibrate` uses
labelled full texts to learn how to weight the maximum word margin against toxic word density.

Case and punctuation within a word are ignored, and spaced-out letters are joined. The kernel
itself tolerates inserted, doubled and missing letters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    log,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ludomart.llm.documents import text_or_empty
from ludomart.llm.runs import (
    to_list_array,
    offsets_from_sizes,
    flatten_lists,
    run_indices,
    reduce_runs,
)
from ludomart.llm.string_kernel import (
    KernelMachine,
    MarginCache,
    SubsequenceKernel,
    fit_linear,
    fit_machine,
)
from ludomart.llm.words import count_words, distinct, apply_text_udf, split_words
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.ranking import top_k
from ludomart.operators.rows import union_all
from ludomart.runtime.scratch import materialize

THRESHOLD = 0.3

# Longer words and sentences are split into chunks of these sizes.
MAX_WORD_CHARACTERS = 32
MAX_SENTENCE_WORDS = 64

# Maps a margin of 1, the training target for a toxic sentence, to a score of 0.98.
_SIGMOID_SCALE = 4.0

_SENTENCE_BREAK = r"(?<=[.!?])(?<!\b\p{L}\.)\s+|\n"
_MIN_SPACED_LETTERS = 3

# Pool evidence across words with a common prefix, since each form of an insult may be rare. The
# stems of a whole language or topic can skew toxic by chance, so stems use higher baseline odds.
_STEM_LENGTHS = (3, 4, 5, 6)
_STEM_ODDS = 3

# Words above this margin add to toxic word density, which saturates at one insult per N words.
_MIN_TOXIC_MARGIN = -0.5
_WORDS_PER_TOXIC_WORD = 100


@dataclass(frozen=True)
class Classifier:
    """A word-level SVM and the weights that pool word margins into a text-level margin.

    `pooling` holds the weights for the maximum word margin and toxic word density, then the bias.
    """

    machine: KernelMachine
    pooling: tuple[float, ...] = (1.0, 0.0, 0.0)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_label: int = 50_000
) -> DataFrame:
    """Return `text` and `toxic` for a hash-based sample of up to `per_label` ids per class.

    `labels` has `doc_id` and `toxic`. Rows with a null in either are ignored, and an id with
    conflicting labels is toxic. The sampled ids are broadcast to avoid shuffling the corpus.
    """
    valid = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .toDF("doc_id", "toxic")
        .dropna()
    )
    doc_labels = aggregate_by(valid, ["doc_id"], toxic=F.max("toxic"))
    sample = union_all(
        top_k(doc_labels.filter(col("toxic") == label), [xxhash64("doc_id")], per_label)
        for label in (True, False)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return materialize(texts.drop("doc_id"), "labelled-texts")


def label_sentences(texts: DataFrame, min_evidence: float = 6.5) -> DataFrame:
    """Derive labelled sentences (`text`, `toxic`) from full texts with the same columns.

    Every sentence of a clean text is labelled clean. A sentence of a toxic text is labelled toxic
    if it has a word whose log-likelihood ratio is at least `min_evidence` and at least a third of
    the highest in that text. The remaining sentences are ambiguous and are dropped.
    A rare word can inherit the evidence of its stem. Duplicates and near-duplicates count once,
    so their ordinary words are not mistaken for insults.
    """
    toxic, clean = _split_by_label(texts)
    sentence = explode(split("text", _SENTENCE_BREAK)).alias("text")
    # Near-duplicates almost always share the same word-level MinHash.
    minhash = array_min(transform("words", lambda word: xxhash64(word))).alias("family")
    tokenized = materialize(toxic.withColumn("words", _word_lists()), "toxic-texts")
    evidence = _score_word_evidence(
        tokenized.select(minhash, "words"), _count_words(clean)
    )
    toxic_words = materialize(
        evidence.filter(col("evidence") >= min_evidence), "telling-words"
    )

    sentences = tokenized.select(xxhash64("text").alias("parent"), sentence)
    sentences = sentences.withColumn("sentence", xxhash64("text"))
    words = sentences.select("parent", "sentence", explode(_word_lists()).alias("word"))
    sentence_evidence = aggregate_by(
        words.join(toxic_words, "word"),
        ["parent", "sentence"],
        evidence=F.max("evidence"),
    )
    is_toxic = 3 * col("evidence") >= F.max("evidence").over(
        Window.partitionBy("parent")
    )
    toxic_keys = sentence_evidence.withColumn("stands_out", is_toxic).filter(
        "stands_out"
    )
    toxic_sentences = sentences.join(toxic_keys, ["parent", "sentence"], "left_semi")
    return toxic_sentences.select("text", lit(True).alias("toxic")).unionByName(
        clean.select(sentence, lit(False).alias("toxic"))
    )


def train(
    sentences: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 1024,
    max_toxic_sentences: int = 10_000,
    clean_words_per_fit: int = 2500,
    fits: int = 4,
    cost: float = 4.0,
) -> Classifier:
    """Train a classifier on sentences with `text` and `toxic` columns, ignoring null labels.

    Training uses a bounded sample: up to `max_toxic_sentences` distinct toxic sentences, selected
    by hash, and the most frequent clean words. Between fits, Spark mines all clean sentences for
    the `clean_words_per_fit` hardest negative words and adds them to the training set. With no
    toxic sentences, the classifier predicts clean for everything.
    """
    toxic, clean = _split_by_label(sentences)
    clean_words = _count_words(clean)
    candidates, offsets, evidence = _sample_toxic_sentences(
        toxic, clean_words, max_toxic_sentences
    )
    if not len(candidates):
        return Classifier(KernelMachine(kernel, candidates, np.zeros(0), -1.0))
    candidates, word_ids = distinct(candidates)

    word_scores, svm = evidence, None
    negatives = top_k(clean_words, [desc("count")], clean_words_per_fit).toArrow()
    for _ in range(fits):
        if svm:
            word_scores = np.where(
                evidence > 0, svm.margins(candidates)[word_ids], -np.inf
            )
            negatives = _add_hard_negatives(
                negatives, clean_words, svm, clean_words_per_fit
            )
        top_indices = np.lexsort([-word_scores, run_indices(offsets)])[offsets[:-1]]
        pos_words, pos_counts = np.unique_counts(word_ids[top_indices])
        count_order = np.argsort(-pos_counts, kind="stable")
        pos_words = candidates.take(pos_words[count_order])
        neg_words = negatives["word"].combine_chunks()
        costs = cost * np.append(
            np.sqrt(pos_counts[count_order]), -np.sqrt(negatives["count"])
        )
        basis = pa.concat_arrays([pos_words[: landmarks // 2], neg_words]).unique()[
            :landmarks
        ]
        svm = fit_machine(
            kernel, pa.concat_arrays([pos_words, neg_words]), costs, basis
        )
    return Classifier(svm)


def calibrate(model: Classifier, texts: DataFrame) -> Classifier:
    """Fit the pooling weights on full texts with `text` and `toxic` columns.

    The weights barely change if the maximum word margin already separates the classes. Texts with
    no label or no words are ignored. Spark aggregates the rest into fewer than 100,000 bins.
    """
    cache = MarginCache(model.machine)

    def bin_features(texts: pa.Array) -> pa.Array:
        max_margins, density = _toxicity_features(texts, cache)
        rounded = [np.clip(max_margins, -2, 2).round(2), density.round(2)]
        has_no_words = pa.array(np.isinf(max_margins))
        return pa.StructArray.from_arrays(
            rounded, ["worst", "density"], mask=has_no_words
        )

    feature_bin = apply_text_udf(bin_features, "worst double, density double").alias(
        "cell"
    )
    counts = texts.groupBy(feature_bin, col("toxic").cast("boolean")).count().collect()
    samples = sorted(
        (x, n if toxic else -n) for x, toxic, n in counts if x and toxic is not None
    )
    features = np.array([(*x, 1.0) for x, _ in samples]).reshape(-1, len(model.pooling))
    costs = np.array([cost for _, cost in samples], float)
    return Classifier(
        model.machine, tuple(fit_linear(features, costs, np.array(model.pooling)))
    )


def score(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and `predicted`, which is 1 if `score >= threshold`.

    Runs in a single pass with no shuffle. Texts with no words, including nulls, score 0, and long
    texts are not truncated. All rows are preserved, including duplicates. Existing `score` and
    `predicted` columns are overwritten; all other columns are unchanged.
    """
    scores = _scores(model)
    return docs.withColumns(
        {"score": scores, "predicted": (scores >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below `threshold`, leaving the schema unchanged."""
    return docs.filter(_scores(model) < threshold)


def extract_normalized_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalized vocabulary, each token's index into it, and each text's offsets."""
    raw_words, offsets = split_words(texts)
    raw_words, word_ids = distinct(raw_words)
    lower = pc.utf8_lower(raw_words)
    spaced = _replace_where(lower, pc.invert(pc.string_is_ascii(lower)), r"\pZ", " ")
    stripped = _replace_where(
        spaced, pc.invert(pc.ascii_is_alnum(spaced)), r"[^\pL\pM\pN ]+", ""
    )
    too_long = pc.greater(pc.binary_length(stripped), MAX_WORD_CHARACTERS)
    chunked = _replace_where(
        stripped, too_long, rf"(\S{{{MAX_WORD_CHARACTERS}}})", r"\1 "
    )
    chunks, chunk_offsets = split_words(chunked)
    vocab, chunk_ids = distinct(chunks)
    word_ids, inner_offsets = flatten_lists(
        to_list_array(chunk_ids, chunk_offsets).take(word_ids)
    )
    return _join_spaced_letters(
        vocab, word_ids.to_numpy().copy(), inner_offsets[offsets]
    )


def _replace_where(
    words: pa.Array, mask: pa.Array, pattern: str, replacement: str
) -> pa.Array:
    """Apply a regex replacement only where `mask` is true, avoiding its cost on other words."""
    replaced = pc.replace_substring_regex(words.filter(mask), pattern, replacement)
    return pc.replace_with_mask(words, mask, replaced)


def _join_spaced_letters(
    vocab: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Replace the first token in a run of single letters with the word that the run spells."""
    positions = np.flatnonzero(pc.utf8_length(vocab).to_numpy()[word_ids] == 1)
    starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | np.isin(positions, offsets)
    )
    run_offsets = np.append(starts, len(positions))
    joined = pc.binary_join(
        to_list_array(vocab.take(word_ids[positions]), run_offsets), ""
    )
    long_enough = np.diff(run_offsets) >= _MIN_SPACED_LETTERS
    word_ids[positions[starts[long_enough]]] = len(vocab) + np.arange(long_enough.sum())
    return pa.concat_arrays([vocab, joined.filter(long_enough)]), word_ids, offsets


def _scores(model: Classifier) -> Column:
    cache = MarginCache(model.machine)

    def score_batch(texts: pa.Array) -> pa.Array:
        margins, density = _toxicity_features(texts, cache)
        has_words = np.isfinite(margins)
        pooled = (
            np.column_stack([margins, density, np.ones(len(texts))])[has_words]
            @ model.pooling
        )
        # One high-confidence toxic word is enough, regardless of text length.
        margins[has_words] = np.maximum(pooled, margins[has_words] - 1)
        return pa.array((1 + np.tanh(_SIGMOID_SCALE * margins / 2)) / 2)

    return apply_text_udf(score_batch, "double")


def _toxicity_features(
    texts: pa.Array, cache: MarginCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum word margin and its toxic word density (from 0 to 1)."""
    vocab, word_ids, offsets = extract_normalized_words(texts)
    margins = cache.margins(vocab)
    word_toxicity = np.interp(margins, [_MIN_TOXIC_MARGIN, 1], [0, 1])
    total_toxicity = reduce_runs(np.add, word_toxicity[word_ids], offsets)
    density = total_toxicity / np.maximum(np.diff(offsets) / _WORDS_PER_TOXIC_WORD, 1)
    return reduce_runs(np.maximum, margins[word_ids], offsets, -np.inf), np.minimum(
        density, 1
    )


def _split_by_label(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated toxic texts and all clean texts."""
    df = texts.select(text_or_empty(), col("toxic").cast("boolean")).toDF(
        "text", "toxic"
    )
    return df.filter("toxic").select("text").distinct(), df.filter("NOT toxic").select(
        "text"
    )


def _word_lists() -> Column:
    def tokenize(texts: pa.Array) -> pa.Array:
        vocab, word_ids, offsets = extract_normalized_words(texts)
        return to_list_array(vocab.take(word_ids), offsets)

    return array_distinct(apply_text_udf(tokenize, "array<string>"))


def _count_words(texts: DataFrame) -> DataFrame:
    def extract_words(texts: pa.Array) -> pa.Array:
        vocab, word_ids, _ = extract_normalized_words(texts)
        return vocab.take(word_ids)

    return materialize(count_words(texts, extract_words), "clean-words")


def _score_word_evidence(toxic_texts: DataFrame, clean_words: DataFrame) -> DataFrame:
    """Return each `word` overrepresented in toxic texts, with its best word or stem `evidence`."""
    occurrences = toxic_texts.select("family", explode("words").alias("word"))
    toxic_words = aggregate_by(occurrences, ["word"], toxic=count_distinct("family"))
    (toxic_total,) = toxic_texts.agg(F.sum(size("words"))).first()
    (clean_total,) = clean_words.agg(F.sum("count")).first()
    odds = ((toxic_total or 0) + 1) / ((clean_total or 0) + 1)

    count_aggs = {
        "toxic": zeroifnull(F.sum("toxic")),
        "count": zeroifnull(F.sum("count")),
    }
    prefixes = array_distinct(array(*[substring("word", 1, n) for n in _STEM_LENGTHS]))
    stemmed = union_all([toxic_words, clean_words]).withColumn(
        "stem", explode(prefixes)
    )
    stems = aggregate_by(stemmed, ["stem"], **count_aggs)
    stems = stems.select(
        "stem", _log_likelihood_ratio(_STEM_ODDS * odds).alias("pooled")
    )
    words = toxic_words.join(clean_words, "word", "left").fillna(0, ["count"])
    candidates = words.select("word", _log_likelihood_ratio(odds).alias("own")).filter(
        "own > 0"
    )
    candidates = candidates.withColumn("stem", explode(prefixes))
    with_stem_scores = candidates.join(stems.filter("pooled > 0"), "stem", "left")
    return aggregate_by(
        with_stem_scores, ["word"], evidence=F.max(greatest("own", "pooled"))
    )


def _log_likelihood_ratio(odds: float) -> Column:
    """Return the log-likelihood ratio that `toxic` / clean `count` exceeds `odds`, or 0 if not."""
    toxic = col("toxic")
    clean = col("count")
    base_rate = odds / (1 + odds)
    rate = toxic / (toxic + clean)
    clean_term = when(clean > 0, clean * log((1 - rate) / (1 - base_rate))).otherwise(
        0.0
    )
    return when(rate > base_rate, toxic * log(rate / base_rate) + clean_term).otherwise(
        0.0
    )


def _sample_toxic_sentences(
    toxic: DataFrame, clean_words: DataFrame, sample_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return candidate words, sentence offsets and evidence for up to `sample_size` sentences."""
    starts = sequence(lit(1), size("words"), lit(MAX_SENTENCE_WORDS))
    chunks = transform(
        starts, lambda start: F.slice("words", start, MAX_SENTENCE_WORDS)
    )
    tokenized = toxic.select(_word_lists().alias("words"))
    bags = tokenized.select(explode(when(size("words") > 0, chunks)).alias("words"))
    bags = bags.withColumn("family", xxhash64("words")).dropDuplicates(["family"])
    bags = materialize(bags, "toxic-sentences")

    words = top_k(bags, ["family"], sample_size).select(
        "family", explode("words").alias("word")
    )
    candidates = words.join(_score_word_evidence(bags, clean_words), "word").toArrow()
    candidates = candidates.sort_by([("family", "ascending"), ("word", "ascending")])
    offsets = offsets_from_sizes(
        np.unique(candidates["family"].to_numpy(), return_counts=True)[1]
    )
    return (
        candidates["word"].combine_chunks(),
        offsets,
        candidates["evidence"].to_numpy(),
    )


def _add_hard_negatives(
    negatives: pa.Table, clean_words: DataFrame, svm: KernelMachine, limit: int
) -> pa.Table:
    """Add the highest-margin clean words to `negatives`, then sort by descending margin."""

    def compute_margins(words: pa.Array) -> pa.Array:
        return pa.array(svm.margins(words))

    scored = clean_words.withColumn(
        "margin", arrow_udf(compute_margins, "double")("word")
    )
    hardest = top_k(scored, [desc("margin")], limit).toArrow().drop_columns("margin")
    new_negatives = hardest.filter(
        pc.invert(pc.is_in(hardest["word"], negatives["word"]))
    )
    combined = pa.concat_tables([negatives, new_negatives])
    margins = svm.margins(combined["word"].combine_chunks())
    return combined.take(np.argsort(-margins, kind="stable"))
