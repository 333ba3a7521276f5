"""Perplexity under a class-based n-gram model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(token | class). Texts are tokenized by
lowercasing ASCII letters, splitting on ASCII whitespace and appending an end-of-text token.

Every word in the corpus is counted and has its own probability. The most frequent words are
clustered individually. The rest are too rare for that, so they are hashed into pools by suffix
and the pools are clustered, which also assigns a class to out-of-vocabulary words.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
)

from ludomart.llm.exchange import BOUNDARY, exchange_classes
from ludomart.llm.runs import (
    to_list_array,
    offsets_from_sizes,
    flatten_bytes,
    reduce_runs,
)
from ludomart.llm.words import (
    count_words,
    extend_hashes,
    apply_text_udf,
    lookup_word_indices,
    split_by_frequency,
    split_words,
    iter_text_chunks,
)
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.rows import union_all
from ludomart.runtime.scratch import materialize

SUFFIX_BYTES = 3
MAX_CLASS_NGRAMS = 1 << 24

_PARTIAL_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Broadcast words, most frequent first. The first `clustered` are clustered individually."""

    words: pa.Array
    counts: np.ndarray
    clustered: int
    pools: int

    @property
    def units(self) -> int:
        """The number of clustering units: the boundary, the clustered words, then the pools."""
        return 1 + self.clustered + self.pools

    def look_up(
        self, words: pa.Array, limit: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in the first `limit` entries (-1 if absent) and its unit id."""
        indices = lookup_word_indices(words, self.words[:limit])
        pooled = np.flatnonzero((indices < 0) | (indices >= self.clustered))
        data, offsets = flatten_bytes(words)
        suffix_hashes = 0
        for from_end in range(1, SUFFIX_BYTES + 1):
            suffix_bytes = data[
                np.maximum(offsets[pooled + 1] - from_end, offsets[pooled])
            ]
            suffix_hashes = extend_hashes(suffix_hashes, suffix_bytes.astype(np.uint64))
        units = 1 + indices.astype(np.int64)
        units[pooled] = 1 + self.clustered + suffix_hashes % self.pools
        return indices, units

    def unit_sequence(self, texts: pa.Array) -> np.ndarray:
        """Return the unit ids of all tokens as one array, with a boundary after each text."""
        words, offsets = _tokenize(texts)
        return np.insert(self.look_up(words, self.clustered)[1], offsets[1:], BOUNDARY)


@dataclass(frozen=True)
class ClassModel:
    """A trained model. Only `vocabulary`, a table of `word` and `count`, grows with the corpus.

    `transitions` holds the conditional log10 probability of each class n-gram's last class.
    A word's emission probability is its count, or `unknown_count` if it is out of vocabulary,
    divided by the `class_mass` of its class.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_mass: np.ndarray
    unknown_count: float
    texts: int
    tokens: int
    distinct_tokens: int


def train(
    docs: DataFrame,
    classes: int = 64,
    order: int = 3,
    sweeps: int = 4,
    clustered_words: int = 1 << 14,
    pools: int = 1 << 10,
    broadcast_words: int = 1 << 18,
) -> ClassModel:
    """Learn word classes, class transitions and word counts from all texts.

    Transitions are smoothed by Witten-Bell interpolation. Unknown words get the same total mass
    as words seen once (Good-Turing), divided by Chao's estimate of their number, so gibberish is
    penalized. Counts for up to `broadcast_words` words are sent to every task, and the rest are
    looked up with a join. Duplicate rows are each counted, and empty input produces an empty
    vocabulary.
    """
    if classes < 2 or order < 1 or classes**order > MAX_CLASS_NGRAMS:
        raise ValueError(
            f"need two classes or more, and at most {MAX_CLASS_NGRAMS} class n-grams"
        )
    vocabulary = materialize(
        count_words(docs, lambda texts: _tokenize(texts)[0]), "vocabulary"
    )
    count_of_counts = [count_if(col("count") == frequency) for frequency in (1, 2)]
    vocab_size, singletons, doubletons = vocabulary.agg(
        F.count("*"), *count_of_counts
    ).first()
    frequent, _ = split_by_frequency(vocabulary, max(broadcast_words, clustered_words))
    num_clustered = min(clustered_words, len(frequent))
    lexicon = Lexicon(
        frequent["word"], frequent["count"].to_numpy(), num_clustered, pools
    )

    bigrams = _count_ngrams(docs, lexicon.unit_sequence, lexicon.units, 2).select(
        expr(f"ngram div {lexicon.units}").cast("int").alias("left"),
        (col("ngram") % lexicon.units).cast("int").alias("right"),
        "count",
    )
    unit_classes = exchange_classes(bigrams, lexicon.units, classes, sweeps)

    def to_class_sequence(texts: pa.Array) -> np.ndarray:
        return unit_classes[lexicon.unit_sequence(texts)]

    class_ngrams = _count_ngrams(docs, to_class_sequence, classes, order).toArrow()
    counts = np.zeros((classes,) * order, np.int64)
    counts.flat[class_ngrams["ngram"].to_numpy()] = class_ngrams["count"].to_numpy()

    class_counts = counts.reshape(-1, classes).sum(axis=0)
    num_texts = int(class_counts[BOUNDARY])
    pooled = class_counts - np.bincount(
        unit_classes[:-pools], [num_texts, *lexicon.counts[:num_clustered]], classes
    )
    in_use, has_pool = (
        np.isin(range(classes), ids) for ids in (unit_classes, unit_classes[-pools:])
    )
    return ClassModel(
        vocabulary=vocabulary,
        lexicon=lexicon,
        classes=unit_classes,
        transitions=_log10(_interpolate_witten_bell(counts, in_use / in_use.sum())),
        class_mass=class_counts + has_pool + singletons * pooled / max(pooled.sum(), 1),
        unknown_count=min(1.0, (2 * doubletons + 1) / (singletons + 1)),
        texts=num_texts,
        tokens=int(class_counts.sum()),
        distinct_tokens=vocab_size + (num_texts > 0),
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per document.

    `score` is the log10 probability of the text, and `base_score` is a unigram baseline with
    add-half smoothing. Texts are read once, and only their rare words are shuffled.

    Empty or null text has only the end-of-text token, and long texts are not truncated. Duplicate
    rows and rows with null ids are scored separately, other columns are ignored, and empty input
    gives empty output.
    """
    partial_scores = docs.select("doc_id", _partial_score(model).alias("partial"))
    numbered = partial_scores.select(
        monotonically_increasing_id().alias("row"), "doc_id", "partial.*"
    )
    partial_scores = materialize(numbered, "partial-scores")

    count = col("count")
    rare_words = partial_scores.select("row", explode("rare").alias("word"))
    rare_scores = rare_words.join(model.vocabulary, "word", "left").select(
        "row",
        count.isNotNull().cast("bigint").alias("n_known"),
        log10(coalesce(count, lit(0)) + 0.5).alias("base_score"),
        log10(coalesce(count, lit(model.unknown_count))).alias("score"),
    )
    n_tokens = F.sum("n_tokens")
    base_mass = model.tokens + 0.5 * (model.distinct_tokens + 1)
    return aggregate_by(
        union_all([partial_scores.drop("rare"), rare_scores]),
        ["row"],
        doc_id=F.max("doc_id"),
        n_tokens=n_tokens,
        n_known=F.sum("n_known"),
        base_score=F.sum("base_score") - n_tokens * log10(lit(base_mass)),
        score=F.sum("score"),
        perplexity=F.pow(10, -F.sum("score") / n_tokens),
    ).drop("row")


def _partial_score(model: ClassModel) -> Column:
    """Compute partial scores per text, omitting `rare` word counts, which are not broadcast."""
    lexicon = model.lexicon
    unit_classes = model.classes
    transitions = model.transitions
    log_mass = _log10(model.class_mass)
    end_token_count = model.texts

    def partial_score(texts: pa.Array) -> pa.Array:
        words, offsets = _tokenize(texts)
        indices, units = lexicon.look_up(words)
        classes = unit_classes[units]
        is_known = indices >= 0
        counts = lexicon.counts[indices[is_known]]
        known_offsets = offsets_from_sizes(is_known)[offsets]

        sequence = np.insert(classes, offsets[1:], BOUNDARY)
        transition_scores = transitions.ravel()[
            _ngrams(sequence, len(transitions), transitions.ndim)
        ]
        score = (
            reduce_runs(np.add, transition_scores, offsets + np.arange(len(offsets)))
            + reduce_runs(np.add, np.log10(counts), known_offsets)
            - reduce_runs(np.add, log_mass[classes], offsets)
        )
        base_score = reduce_runs(
            np.add, np.log10(counts + 0.5), known_offsets
        ) + np.log10(end_token_count + 0.5)
        columns = {
            "n_tokens": np.diff(offsets) + 1,
            "n_known": np.diff(known_offsets) + (end_token_count > 0),
            "base_score": base_score,
            "score": score,
            "rare": to_list_array(words.filter(~is_known), offsets - known_offsets),
        }
        return pa.record_batch(columns).to_struct_array()

    return apply_text_udf(partial_score, _PARTIAL_SCORE_SCHEMA)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def _ngrams(sequence: np.ndarray, base: int, order: int) -> np.ndarray:
    """Encode the n-gram ending at each token in radix `base`, left-padding texts with BOUNDARY."""
    ngrams = sequence.copy()
    previous = np.roll(sequence, 1)
    for lag in range(1, order):
        ngrams += previous * base**lag
        previous = np.where(previous == BOUNDARY, BOUNDARY, np.roll(previous, 1))
    return ngrams


def _count_ngrams(
    docs: DataFrame,
    to_sequence: Callable[[pa.Array], np.ndarray],
    base: int,
    order: int,
) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ngrams, counts = np.unique_counts(
                _ngrams(to_sequence(chunk["text"]), base, order)
            )
            yield pa.record_batch({"ngram": ngrams, "count": counts})

    partial_counts = (
        docs.select("text")
        .toDF("text")
        .mapInArrow(count_partition, "ngram bigint, count bigint")
    )
    return aggregate_by(partial_counts, ["ngram"], count=F.sum("count"))


def _interpolate_witten_bell(counts: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Interpolate with the lower-order model, weighted by each context's distinct successors."""
    lower_order = (
        uniform
        if counts.ndim == 1
        else _interpolate_witten_bell(counts.sum(axis=0), uniform)
    )
    num_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + num_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_successors
    )


def _log10(values: np.ndarray) -> np.ndarray:
    return np.log10(values, out=np.full(values.shape, -np.inf), where=values > 0)
