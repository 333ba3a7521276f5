from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ludomart.jobs.streams import stream_bronze_ingest
from ludomart.schema import BRONZE_SALES
from ludomart.sources import feed, landing
from ludomart.streaming.batches import make_idempotent_batch_writer
from ludomart.streaming.feed_quality import HOURLY_QUALITY, monitor_feed
from ludomart.streaming.layers import append_to_bronze
from ludomart.streaming.leaders import DECADE_LEADERS, track_decade_leaders
from ludomart.streaming.replay import split_into_batches
from tests.catalogues import BASE_TIME, to_csv_text, updates
from tests.support import assert_rows_equal, to_row_tuples


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def send(spark, warehouse, catalogue, inbox):
    def publish_and_process(start_query, *rows):
        feed.publish_updates(updates(spark, *rows), str(inbox))
        stream_df = feed.read_update_stream(spark, str(inbox))
        start_query(stream_df, warehouse, catalogue.platform_map).awaitTermination()

    return publish_and_process


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_written_exactly_once_after_restart(
    spark, warehouse, inbox, monkeypatch, published
):
    def run_stream():
        append_to_bronze(
            landing.read_csv_stream(spark, str(inbox)), warehouse, {}
        ).awaitTermination()

    def failing_publish(*versions, publish=warehouse.publish, **metadata):
        if published:
            publish(*versions, **metadata)
        raise InterruptedError("made-up crash")

    (inbox / "1.csv").write_text(to_csv_text([{"title": "A"}]))
    run_stream()
    (inbox / "2.csv").write_text(to_csv_text([{"title": "B"}]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(warehouse, "publish", failing_publish)
        run_stream()
    (inbox / "3.csv").write_text(to_csv_text([{"title": "C"}]))
    run_stream()
    assert_rows_equal(
        warehouse.read(BRONZE_SALES).select("title"), [("A",), ("B",), ("C",)]
    )


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, warehouse):
    write_batch = make_idempotent_batch_writer(
        warehouse, "numbers", lambda df: [warehouse.stage("a.numbers", df)]
    )
    write_batch(spark.range(1), 5)
    with pytest.raises(RuntimeError, match="older than its tables"):
        write_batch(spark.range(2), 0)


def test_running_stream_ingests_files_as_they_arrive(spark, warehouse, inbox):
    stream_df = landing.read_csv_stream(spark, str(inbox))
    query = append_to_bronze(stream_df, warehouse, {}, every="1 second")
    try:
        for count in (1, 2):
            rows = [(count, to_csv_text([{"title": "A"}]))]
            landing.write_landing_files(
                spark.createDataFrame(rows, "file_id long, content string"), str(inbox)
            )
            query.processAllAvailable()
            assert warehouse.read(BRONZE_SALES).count() == count
    finally:
        query.stop()


def test_backfill_is_idempotent(spark, warehouse, awkward):
    first_df, second_df = (
        stream_bronze_ingest(spark, awkward, warehouse.root) for _ in range(2)
    )
    assert_rows_equal(second_df, first_df)


def test_replaced_record_is_removed_from_previous_decade(warehouse, send):
    send(track_decade_leaders, {"total_sales": "1", "release_date": "05-05-1995"})
    assert to_row_tuples(warehouse.read(DECADE_LEADERS)) == [
        ("1990", 1, "Alpha", 1, 1.0)
    ]
    replacement = {"update_id": 2, "total_sales": "2", "release_date": "05-05-2005"}
    for _ in range(2):
        send(track_decade_leaders, replacement)
        assert to_row_tuples(warehouse.read(DECADE_LEADERS)) == [
            ("2000", 1, "Alpha", 1, 2.0)
        ]


def test_hourly_quality_counts_late_updates_by_event_time_and_ignores_duplicates(
    warehouse, send
):
    next_year = BASE_TIME + timedelta(days=365)
    first = {"update_id": 1, "total_sales": "1"}
    send(
        monitor_feed,
        first,
        {"update_id": 3, "changed_at": next_year, "received_at": next_year},
    )
    late = {
        "update_id": 2,
        "received_at": next_year,
        "critic_score": "11",
        "console": None,
    }
    send(monitor_feed, first, late, late)
    assert_rows_equal(
        warehouse.read(HOURLY_QUALITY),
        [(BASE_TIME, 2, 1, 0, 1, 1, 1), (next_year, 1, 0, 0, 0, 0, 0)],
    )


@pytest.mark.parametrize("count", [1, 3])
def test_split_into_batches_includes_each_row_exactly_once(spark, count):
    batches = [
        to_row_tuples(df)
        for df in split_into_batches(spark.range(90), col("id"), count)
    ]
    assert sum(batches, []) == to_row_tuples(spark.range(90))
    assert [len(batch) for batch in batches] == pytest.approx(
        [90 / count] * count, abs=2
    )
