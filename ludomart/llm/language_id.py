"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share the same hash functions and are
packed together, one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of
the languages that contain it. The predicted language is the one whose bit is set most often,
after correcting for its filter's known false positive rate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bit_or,
    col,
    explode,
    expr,
    lit,
)

from ludomart.llm.runs import to_list_array, run_indices, reduce_runs
from ludomart.llm.words import (
    distinct,
    extend_hashes,
    padded_characters,
    apply_text_udf,
    split_words,
    iter_text_chunks,
)
from ludomart.operators.aggregates import aggregate_by
from ludomart.runtime.scratch import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_CHUNK_BYTES = 1 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double"


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language `i` uses bit `i % 8` of each slot in `slices[i // 8]`."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    orders: tuple[int, ...]
    hashes: int

    def masks(self, ngrams: np.ndarray, row: int) -> np.ndarray:
        """Return each hashed n-gram's membership bitmask for the eight languages in `row`."""
        slots = _slots(ngrams, self.hashes, self.slices.shape[1])
        return np.bitwise_and.reduce([self.slices[row][slot] for slot in slots])

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        words, text_offsets = split_words(texts)
        words, word_ids = distinct(words)
        ngrams, is_valid, word_offsets = _ngrams(words, self.orders)

        def count_per_text(flags: np.ndarray) -> np.ndarray:
            per_word = reduce_runs(
                np.add, flags.sum(axis=0, dtype=np.int64), word_offsets
            )
            return reduce_runs(np.add, per_word[word_ids], text_offsets)

        hits = np.zeros((len(texts), len(self.languages)))
        for row in range(len(self.slices)):
            masks = self.masks(ngrams, row) * is_valid
            for lang_id in range(8 * row, min(8 * row + 8, len(self.languages))):
                hits[:, lang_id] = count_per_text(masks >> lang_id % 8 & 1)
        hit_rates = hits / np.maximum(count_per_text(is_valid), 1)[:, None]
        fp_rates = self.false_positive_rates
        return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)


def train(
    docs: DataFrame,
    orders: tuple[int, ...] = (2, 3, 4, 5),
    min_freq: float = 1e-6,
    min_freq_ratio: float = 0.2,
    slot_bits: int = 22,
    hashes: int = 3,
) -> LanguageFilters:
    """Build the Bloom filters from the n-grams of all documents with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency is at least `min_freq`,
    which bounds the fill ratio, and at least `min_freq_ratio` times its relative frequency in any
    other language, which excludes quoted foreign text. Each filter has `2**slot_bits` bits.
    """
    labelled = docs.select(col("lang").cast("string"), "text").toDF("lang", "text")
    with materialized(
        _count_ngrams(labelled.dropna(subset="lang"), orders), "ngrams"
    ) as counts:
        totals = dict(
            counts.groupBy("lang").sum("count").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        languages = sorted(totals)
        slices = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
        if languages:
            lang_id = array_position(lit(languages), col("lang")) - 1
            freq = (
                col("count") / lit([float(totals[name]) for name in languages])[lang_id]
            )
            max_freq = F.max(freq).over(Window.partitionBy("ngram"))
            is_member = (freq >= min_freq) & (freq >= min_freq_ratio * max_freq)
            flagged = counts.withColumns({"language": lang_id, "is_member": is_member})
            masks = _slot_masks(flagged.filter("is_member"), hashes, 1 << slot_bits)
            slices[masks["row"].to_numpy(), masks["slot"].to_numpy()] = masks[
                "mask"
            ].to_numpy()
    fill_ratios = np.array(
        [(slices[i // 8] >> i % 8 & 1).mean() for i in range(len(languages))]
    )
    return LanguageFilters(
        tuple(languages), slices, fill_ratios**hashes, orders, hashes
    )


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language in one pass, adding `lang_pred`, `score` and `margin`.

    `score` is the fraction of the text's n-grams found in the language (0 to 1), corrected for
    false positives, and `margin` is its lead over the runner-up. Ties go to the first language by
    name. The prediction is `und` with score 0 if the text is null or has no letters, or if the
    filters have no languages. All rows are preserved, including duplicates. Input columns pass
    through unless they share a name with one of the three output columns.
    """

    def predict(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        undetermined_scores = np.where(
            has_letter.to_numpy(zero_copy_only=False), -np.inf, np.inf
        )
        coverage = np.column_stack([filters.coverage(texts), undetermined_scores])
        predicted_ids = coverage.argmax(axis=1)
        coverage[predicted_ids == len(filters.languages)] = 0
        sorted_scores = np.sort(np.pad(coverage.clip(0, 1), [(0, 0), (1, 0)]), axis=1)
        columns = {
            "lang_pred": pa.array([*filters.languages, UNDETERMINED]).take(
                predicted_ids
            ),
            "score": sorted_scores[:, -1],
            "margin": sorted_scores[:, -1] - sorted_scores[:, -2],
        }
        return pa.record_batch(columns).to_struct_array()

    prediction = apply_text_udf(predict, _PREDICTION_SCHEMA, _CHUNK_BYTES)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "margin")}
    )


def _ngrams(words: pa.Array, orders: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    """Return n-gram hashes by order and start position, a within-word mask, and word offsets."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    characters, offsets = padded_characters(letters)
    word = run_indices(offsets)
    remaining = np.where(
        np.diff(offsets)[word] > 2, offsets[word + 1] - np.arange(len(word)), 0
    )
    hashes, by_order = 0, {}
    for order in range(1, max(orders) + 1):
        hashes = by_order[order] = extend_hashes(hashes, np.roll(characters, 1 - order))
    return (
        np.array([by_order[n] for n in orders]),
        remaining >= np.array(orders)[:, None],
        offsets,
    )


def _slots(ngrams: np.ndarray, hashes: int, n_slots: int) -> Iterator[np.ndarray]:
    """Compute slots by double hashing, splitting each n-gram hash into a start and an odd stride."""
    start = ngrams.astype(np.uint32)
    stride = (ngrams >> 32).astype(np.uint32) | 1
    return (start + step * stride & n_slots - 1 for step in range(hashes))


def _count_ngrams(labelled: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for chunk in iter_text_chunks([lang_batch], _CHUNK_BYTES):
                    words, freqs = (
                        split_words(chunk["text"])[0].value_counts().flatten()
                    )
                    ngrams, is_valid, offsets = _ngrams(words, orders)
                    weights = np.broadcast_to(
                        freqs.to_numpy()[run_indices(offsets)], ngrams.shape
                    )
                    uniques, inverse = distinct(
                        pa.array(ngrams[is_valid].view(np.int64))
                    )
                    counts = np.bincount(inverse, weights[is_valid]).astype(np.int64)
                    langs = pa.repeat(lang, len(uniques))
                    yield pa.record_batch(
                        {"lang": langs, "ngram": uniques, "count": counts}
                    )

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, ngram bigint, count bigint"
    )
    return aggregate_by(partial_counts, ["lang", "ngram"], count=F.sum("count"))


def _slot_masks(members: DataFrame, hashes: int, n_slots: int) -> pa.Table:
    """Collect each nonzero `mask` by `row` and `slot`. The filter size bounds the result."""

    def hash_to_slots(ngrams: pa.Array) -> pa.Array:
        slots = np.column_stack(
            list(_slots(ngrams.to_numpy().view(np.uint64), hashes, n_slots))
        )
        return to_list_array(
            slots.ravel().astype(np.int32), np.arange(len(slots) + 1) * hashes
        )

    bits = members.withColumn(
        "slots", arrow_udf(hash_to_slots, "array<int>")("ngram")
    ).select(
        expr("CAST(language DIV 8 AS tinyint) AS row"),
        explode("slots").alias("slot"),
        expr("CAST(shiftleft(1, CAST(language % 8 AS int)) AS smallint) AS bit"),
    )
    return aggregate_by(bits, ["row", "slot"], mask=bit_or("bit")).toArrow()
