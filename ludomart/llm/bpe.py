"""Byte-pair encoding via a distinct-word lookup table, and decoding via a token lookup table.

Words repeat heavily in a corpus, so the merges are applied once per distinct word, and the token
ids are then joined back to each occurrence. That join is split by frequency to avoid skew:
frequent words, which would be hot keys, are broadcast, and only rare words are shuffled.

A tokenizer is given as the path to a `tokenizers` JSON file, which is read only on the driver.
It must discard whitespace and never merge a letter with punctuation, as is the case for
tokenizers with end-of-word markers. Other tokenizers are rejected.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ludomart.llm.documents import PassthroughColumns, row_key
from ludomart.llm.runs import (
    to_binary_array,
    to_list_array,
    offsets_from_sizes,
    flatten_lists,
    run_indices,
    flatten_bytes,
    reduce_runs,
    release_memory,
    slice_by_size,
    rebatch_by_run,
)
from ludomart.llm.words import (
    count_words,
    lookup_word_indices,
    split_by_frequency,
    split_words,
    iter_text_chunks,
)
from ludomart.operators.aggregates import aggregate_by
from ludomart.runtime.scratch import materialize, materialized
from ludomart.runtime.session import temporary_settings

# A Latin letter followed by punctuation. Splitting there lets "word" and "word," share one table
# entry. Apostrophes in contractions and brackets in special tokens are not matched.
_LETTER_THEN_PUNCTUATION = r'([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?")*%$#])'

_VALIDATION_TEXT = ' It\'s "déjà vu",\tOK?!\r\n(Twice: 3.14%)  the end. '

_WORDS_PER_CALL = 4096
_INDEX_BYTES_PER_CHUNK = 1 << 18
_CHUNKS_PER_BATCH = 1 << 13

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_word_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return each distinct `word` in the texts with its `count` and token `ids`."""
    tokenizer_json = _load_tokenizer_json(tokenizer)
    _require_word_level_encoding(Tokenizer.from_str(tokenizer_json))

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hf_tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch in batches:
            for start in range(0, len(batch), _WORDS_PER_CALL):
                chunk = batch.slice(start, _WORDS_PER_CALL)
                yield chunk.append_column(
                    "ids", _encode_words(hf_tokenizer, chunk["word"])
                )
        del hf_tokenizer
        release_memory()

    word_counts = count_words(docs, lambda texts: _pre_tokenize(texts)[0])
    return word_counts.mapInArrow(
        encode_words, "word string, count bigint, ids array<int>"
    )


def encode(
    docs: DataFrame, tokenizer: str, broadcast_words: int = 1 << 19
) -> DataFrame:
    """Tokenize the documents, replacing `text` with token `ids`.

    `id_bytes` holds the same ids as little-endian 32-bit integers for training data loaders.
    No special tokens, padding or truncation are applied; special token strings in the text are
    encoded as those tokens. Empty or null text produces no ids. Duplicate rows are each encoded
    in full, and empty input gives empty output. Other columns pass through, unless they are
    named `ids` or `id_bytes`.

    Up to `broadcast_words` words are broadcast. Texts are shuffled as indices into that list,
    at under two bytes per word, and then joined to the token ids of their remaining words.
    """
    passthrough = PassthroughColumns(docs, "text", "ids", "id_bytes")
    keyed = docs.select(
        *passthrough.packed(), row_key().alias("key"), col("text").alias("text")
    )
    with (
        temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF),
        materialized(build_word_table(docs, tokenizer), "words") as word_table,
    ):
        frequent, others = split_by_frequency(word_table, broadcast_words)
        frequent_words = frequent["word"]
        frequent_ids = frequent["ids"]
        rare_ids = materialize(
            _lookup_rare_word_ids(keyed.select("key", "text"), frequent_words, others),
            "rare-ids",
        )

    def to_word_indices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, offsets = _pre_tokenize(chunk["text"])
            packed_indices = _encode_varints(
                _vocabulary_indices(words, frequent_words), offsets
            )
            yield chunk.drop_columns("text").append_column("places", packed_indices)

    def to_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_by_size(
                pc.binary_length(batch["places"]).to_numpy(), _INDEX_BYTES_PER_CHUNK
            ):
                chunk = batch[span]
                ids, offsets = _merge_token_ids(
                    chunk["places"], frequent_ids, chunk["rare"]
                )
                chunk = chunk.append_column("ids", to_list_array(ids, offsets))
                chunk = chunk.append_column(
                    "id_bytes", to_binary_array(ids.astype("<u4"), offsets)
                )
                yield chunk.drop_columns(["places", "rare"])
        release_memory()

    indexed = keyed.mapInArrow(
        to_word_indices, _extend_schema(keyed.drop("text"), "places binary")
    )
    output_schema = _extend_schema(
        keyed.select(*passthrough.names), "ids array<int>, id_bytes binary"
    )
    encoded = (
        indexed.join(rare_ids, "key", "left")
        .drop("key")
        .mapInArrow(to_token_ids, output_schema)
    )
    return encoded.select(*passthrough.unpacked(), "ids", "id_bytes")


def decode(df: DataFrame, tokenizer: str) -> DataFrame:
    """Replace each row's token `ids` with the `decoded` text, including special tokens.

    Each row's distinct ids are joined to a broadcast token table. The joined rows stay adjacent,
    so the text is rebuilt in the same task without a shuffle. Null and out-of-vocabulary ids are
    skipped, and an empty or null list decodes to an empty string. All rows and other columns are
    preserved, except that an existing `decoded` column is replaced.
    """
    hf_tokenizer = Tokenizer.from_str(_load_tokenizer_json(tokenizer))
    vocabulary = hf_tokenizer.get_vocab()
    decoder = hf_tokenizer.decoder
    token_table = pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    token_table = df.sparkSession.createDataFrame(token_table)
    passthrough = PassthroughColumns(df, "ids", "decoded")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_run(batches, _CHUNKS_PER_BATCH):
            first_rows = batch.take(offsets[:-1])
            ids, id_offsets = flatten_lists(first_rows["ids"])
            tokens = batch["piece"].take(pc.index_in(ids, batch["id"]))
            in_vocabulary = tokens.is_valid().to_numpy(zero_copy_only=False)
            token_lists = to_list_array(
                tokens.drop_null(), offsets_from_sizes(in_vocabulary)[id_offsets]
            )
            if decoder is None:
                texts = pc.binary_join(token_lists, " ")
            else:
                texts = pa.array(
                    map(decoder.decode, token_lists.to_pylist()), pa.string()
                )
            yield first_rows.append_column("decoded", texts).drop_columns(
                columns_to_drop
            )

    columns_to_drop = ["position", "id", "piece", "ids"]
    exploded_ids = posexplode_outer(array_distinct("ids")).alias("position", "id")
    position = coalesce("position", lit(0))
    first_row_columns = [
        when(position == 0, col(name)).alias(name)
        for name in ("ids", *passthrough.names)
    ]
    joined = df.select(*passthrough.packed(), "ids", exploded_ids).join(
        broadcast(token_table), "id", "left"
    )
    joined = joined.select(
        position.alias("position"), "id", "piece", *first_row_columns
    )
    decoded = joined.mapInArrow(
        decode_batches,
        _extend_schema(joined.select(*passthrough.names), "decoded string"),
    )
    return decoded.select(*passthrough.unpacked(), "decoded")


def _load_tokenizer_json(path: str) -> str:
    hf_tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    return hf_tokenizer.to_str()


def _require_word_level_encoding(hf_tokenizer: Tokenizer) -> None:
    special_tokens = [
        token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
    ]
    sample_text = _VALIDATION_TEXT + " ".join(special_tokens)
    per_word_ids = (
        _encode_words(hf_tokenizer, _pre_tokenize(pa.array([sample_text]))[0])
        .flatten()
        .to_pylist()
    )
    if per_word_ids != hf_tokenizer.encode(sample_text, add_special_tokens=False).ids:
        raise ValueError("this tokenizer does not encode a text word by word")


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pc.replace_substring_regex(texts, _LETTER_THEN_PUNCTUATION, r"\1 \2")
    )


def _encode_words(hf_tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    encoding = hf_tokenizer.encode(
        words.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
    return to_list_array(np.array(encoding.ids, np.int32), offsets)


def _lookup_rare_word_ids(
    texts: DataFrame, frequent_words: pa.Array, others: DataFrame
) -> DataFrame:
    """Join rare words to `others` and collect their positions and token ids as `rare` per `key`."""

    def extract_rare_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, offsets = _pre_tokenize(chunk["text"])
            rare_indices = np.flatnonzero(
                _vocabulary_indices(words, frequent_words) == 0
            )
            row_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
            positions = (rare_indices - offsets[row_indices]).astype(np.int32)
            columns = {
                "key": chunk["key"].take(row_indices),
                "position": positions,
                "word": words.take(rare_indices),
            }
            yield pa.record_batch(columns)

    rare_words = texts.mapInArrow(
        extract_rare_words,
        _extend_schema(texts.select("key"), "position int, word string"),
    )
    # A text's rare words are spread across partitions, so map-side aggregation would not help.
    matched = rare_words.join(others, "word").repartition("key")
    return aggregate_by(matched, ["key"], rare=collect_set(struct("position", "ids")))


def _vocabulary_indices(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    """Return each word's 1-based index in the broadcast vocabulary, or 0 for a rare word."""
    return lookup_word_indices(words, frequent_words) + 1


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each run of integers as LEB128: seven data bits and a continuation bit per byte."""
    starts = offsets_from_sizes(
        sum((values >= 1 << shift for shift in (7, 14, 21, 28)), np.uint8(1))
    )
    packed = np.empty(starts[-1], np.uint8)
    write_positions = starts[:-1]
    while len(values):
        has_more = values > 127
        packed[write_positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values, write_positions = values[has_more] >> 7, write_positions[has_more] + 1
    return to_binary_array(packed, starts[offsets])


def _decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed, offsets = flatten_bytes(encoded)
    starts = np.append(0, np.flatnonzero(packed < 128) + 1)
    shifts = 7 * (np.arange(len(packed)) - starts[run_indices(starts)])
    return reduce_runs(np.add, (packed & 127) << shifts, starts), np.searchsorted(
        starts, offsets
    )


def _merge_token_ids(
    packed_indices: pa.Array, frequent_ids: pa.Array, rare: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Merge frequent and rare words' token ids in text order; return flat ids and text offsets."""
    word_indices, offsets = _decode_varints(packed_indices)
    rare_entries, rare_offsets = flatten_lists(rare)
    rare_positions = (
        offsets[run_indices(rare_offsets)] + rare_entries.field("position").to_numpy()
    )
    word_indices[rare_positions] = 1 + len(frequent_ids) + np.arange(len(rare_entries))
    id_lookup = pa.concat_arrays(
        [frequent_ids, rare_entries.field("ids").cast(frequent_ids.type)]
    )
    ids, id_offsets = flatten_lists(id_lookup.take(word_indices - 1))
    return ids.to_numpy(), id_offsets[offsets]


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)])
