"""Jobs that run the corpus operators with default settings on a folder of Parquet tables.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels` (`doc_id`,
`toxic`), `pages` (`page_id`, `url`, `html`) and `embeddings` (`vec_id`, `embedding`, `label`).
Jobs that train a model exclude one fold of the ids and flag it as `held_out`, so their output
also shows how well the model generalises.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit, octet_length, sha2, size

from ludomart.llm import (
    bpe,
    class_ngrams,
    embeddings,
    language_id,
    mixing,
    sharding,
    simhash,
    toxicity,
    warc,
)
from ludomart.llm.digest_index import DigestIndex
from ludomart.llm.documents import in_fold, text_or_empty
from ludomart.llm.words import TEXT_CHUNK_BYTES
from ludomart.runtime.scratch import new_scratch_path

# (number of folds, held-out fold)
LANGUAGE_MODEL_FOLD = (5, 1)
CLASSIFIER_FOLD = (4, 2)

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
MIXING_TEMPERATURE = 2.0

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(TEXT_CHUNK_BYTES))


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table. Also applies `use_small_batches` to the session."""
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def standard_tokenizer() -> str:
    """Return the path of the word-level BPE tokenizer under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def train_toxicity_classifier(spark: SparkSession, folder: str) -> toxicity.Classifier:
    """Train a toxicity classifier on sentences from the labelled training split and calibrate it."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*CLASSIFIER_FOLD))
    texts = toxicity.labelled_sample(read_table(spark, folder, "documents"), labels)
    return toxicity.calibrate(toxicity.train(toxicity.label_sentences(texts)), texts)


def class_ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based trigram model of the corpus and a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = class_ngrams.train(docs.filter(~held_out))
    return class_ngrams.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def warc_round_trip(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record index.

    Duplicate payloads are written as revisit records.
    """
    location = location or new_scratch_path(spark, "archives")
    chunks = warc.page_chunks(read_table(spark, folder, "pages"))
    warc.write_archives(chunks, location, in_order=True)
    records = warc.record_index(warc.read_archives(spark, location))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = tokenizer or standard_tokenizer()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def exact_duplicates(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Add the documents to a digest index and identify the canonical copy of each one's text."""
    return DigestIndex(spark, location).admit(read_table(spark, folder, "documents"))


def hilbert_shards(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write balanced shards clustered by language, source and length, and return the assignments."""
    location = location or new_scratch_path(spark, "shards")
    docs = read_table(spark, folder, "documents")
    sharded = sharding.assign_hilbert_shards(docs, SHARD_DIMENSIONS, SHARDS)
    sharding.write_shards(sharded, SHARD_DIMENSIONS, location)
    return sharding.read_shards(spark, location).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def poisson_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs, mixing.temperature_weights(MIXING_TEMPERATURE))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with n-gram Bloom filters trained on labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(*CLASSIFIER_FOLD)
    predictions = language_id.identify(docs, language_id.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 2."""
    return simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity with a classifier trained on the `labels` table."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(*CLASSIFIER_FOLD)
    scored = toxicity.score(docs, train_toxicity_classifier(spark, folder))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )
