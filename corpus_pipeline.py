"""Pipeline that turns raw documents into a shuffled training mixture of token ids.

Each stage consumes the full output of the previous stage. Its result is materialized as Parquet in
shared scratch storage, so losing an executor only requires recomputing part of one stage.

Every stage treats null text as empty, never truncates text, and returns no rows for empty input.
The first four stages preserve the input columns exactly, regardless of their names. Exact
deduplication keeps one of any identical rows and breaks ties by smallest id, nulls last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from ludomart.llm import bpe, jobs, mixing, simhash, toxicity
from ludomart.llm.digest_index import DigestIndex
from ludomart.runtime.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `sf_dir` labels. Empty text is kept."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_classifier(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Prefer the longest text, then the smallest id."""
    return DigestIndex(spark).drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    jobs.use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Null counts as a source."""
    weights = mixing.temperature_weights(jobs.MIXING_TEMPERATURE)
    return mixing.mix(docs, weights, numbered=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, adding `n_tokens`, `id_bytes` and `decoded`."""
    jobs.use_small_batches(spark)
    tokenizer = jobs.standard_tokenizer()
    encoded = bpe.encode(docs, tokenizer).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )
    return bpe.decode(encoded, tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives an empty result."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
