"""End-to-end tests for the jobs and the pipeline, run against a directory of input tables."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

import corpus_pipeline
from ludomart.llm import jobs, sql
from ludomart.runtime.scratch import materialize
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, to_row_tuples, run_sql

TABLES = ("documents", "labels", "pages", "embeddings")


@pytest.fixture(scope="module")
def no_tables(spark, small, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in TABLES:
        jobs.read_table(spark, small, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.class_ngram_scores,
        jobs.warc_round_trip,
        jobs.bpe_round_trip,
        jobs.exact_duplicates,
        jobs.hilbert_shards,
        jobs.poisson_mixture,
        jobs.predicted_languages,
        jobs.simhash_groups,
        jobs.toxicity_scores,
        jobs.embedding_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_an_empty_result(spark, no_tables, job):
    assert job(spark, no_tables).collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicates, sql.EXACT_DUPLICATES),
        (jobs.warc_round_trip, sql.ARCHIVED_PAGES),
    ],
    ids=["exact_duplicates", "warc_round_trip"],
)
def test_job_matches_reference_sql(spark, medium, job, statement):
    assert_rows_equal(job(spark, medium), to_row_tuples(run_sql(medium, statement)))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_toxicity_has_high_recall_and_low_false_positive_rate_on_holdout(spark, size):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    scored = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    with_labels = scored.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(to_row_tuples(with_labels.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.015


def test_language_predictions_are_accurate_on_holdout(spark, medium):
    predicted = jobs.predicted_languages(spark, medium).filter("held_out")
    with_labels = predicted.join(jobs.read_table(spark, medium, "documents"), "doc_id")
    assert (
        with_labels.agg(
            avg((with_labels.lang == with_labels.lang_pred).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_class_ngram_model_beats_unigram_baseline_on_holdout(spark, small):
    scores = jobs.class_ngram_scores(spark, small).filter("held_out")
    gain = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert scores.agg(gain).first()[0] > 0.1


def test_each_pipeline_stage_transforms_edge_case_rows(spark, odd_rows, tmp_path):
    rng, data_dir = random.Random(2), str(tmp_path)
    # The insult is synthetic test data.
    toxic = [
        (1000 + n, f"{generate_text(rng, 9)} nitwit", "aa", "s0") for n in range(30)
    ]
    long_text = generate_text(rng, 5000)
    near_duplicates = [
        (2000, long_text, "aa", "s0"),
        (2001, f"{long_text} ka", "aa", "s0"),
    ]
    docs = with_clashing_columns(documents(spark, odd_rows + toxic + near_duplicates))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labelled = docs.filter("doc_id < 50 OR doc_id BETWEEN 1000 AND 1019")
    labels = labelled.select(
        "doc_id", (col("doc_id") >= 1000).cast("int").alias("toxic")
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.columns == docs.columns for result in results[:-1])
    clean, exact_deduped, near_deduped, mixed = (
        to_row_tuples(df, ["doc_id", "text"]) for df in results[1:-1]
    )

    assert_rows_equal(clean, [row[:2] for row in odd_rows + near_duplicates])
    normalized = [
        [b"".join((text or "").encode().split()) for _, text in rows]
        for rows in (clean, exact_deduped)
    ]
    assert sorted(set(normalized[0])) == sorted(normalized[1])
    assert {doc_id for doc_id, _ in set(exact_deduped) - set(near_deduped)} == {2001}
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) > 1

    tokenizer = Tokenizer.from_file(jobs.standard_tokenizer())
    decoded = {
        text: tokenizer.decode(tokenizer.encode(text or "").ids)
        for _, text in set(mixed)
    }
    expected = [(doc_id, decoded[text]) for doc_id, text in mixed]
    assert_rows_equal(to_row_tuples(results[-1], ["doc_id", "decoded"]), expected)
