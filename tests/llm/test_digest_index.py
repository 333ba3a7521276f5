import re

import duckdb
import pyarrow.parquet as pq
import pytest

from ludomart.llm import sql
from ludomart.llm.digest_index import DigestIndex, text_digest
from tests.llm.corpora import documents
from tests.support import assert_rows_equal, get_executed_plan, to_row_tuples

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def stated(docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return connection.sql(sql.EXACT_DUPLICATES).to_arrow_table()


def test_dedup_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\nb"),
        (4, "a b"),
        (5, "AB"),
        (6, None),
        (7, " "),
    ]
    result_df = DigestIndex(spark).admit(documents(spark, [*rows, (5, "AB")]))
    expected = [(1, 2, 3, False), (3, 2, 3, False), (2, 2, 3, True), (4, 4, 1, True)]
    expected += [(5, 5, 2, True), (5, 5, 2, False), (6, 7, 2, False), (7, 7, 2, True)]
    assert_rows_equal(to_row_tuples(result_df, DEDUP_RESULT_COLUMNS), expected)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_dedup_matches_reference_sql(spark, odd_docs):
    expected = stated(odd_docs)
    assert_rows_equal(DigestIndex(spark).admit(odd_docs), to_row_tuples(expected))

    deduplicated_df = DigestIndex(spark).drop_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert (
        get_executed_plan(deduplicated_df).split("FileScan")[0].count("Exchange") == 1
    )
    assert_rows_equal(
        to_row_tuples(deduplicated_df, ["doc_id"]),
        to_row_tuples(expected.filter(expected["kept"]), ["doc_id"]),
    )


def test_index_persists_across_sessions_and_batch_replay_is_idempotent(spark, tmp_path):
    location = str(tmp_path / "it's an index")
    DigestIndex(spark, location, buckets=3).admit(
        documents(spark, [(9, "old"), (8, "x")])
    )

    new_session = spark.newSession()
    index = DigestIndex(new_session, location)
    batch = [(1, "o l d"), (2, "new"), (3, "new")]
    for _ in range(2):
        result_rows = to_row_tuples(
            index.admit(documents(new_session, batch), "second"), DEDUP_RESULT_COLUMNS
        )
        assert_rows_equal(
            result_rows, [(1, 9, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        )
    assert_rows_equal(index.entries().select("keep_id"), [(9,), (8,), (2,)])
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, location, buckets=4)


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, odd_docs):
    index = DigestIndex(spark, buckets=4)
    index.admit(odd_docs.filter("doc_id < 30"))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in index.entries().inputFiles()
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    plan = get_executed_plan(
        index.unseen(odd_docs.select(text_digest().alias("digest")))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
