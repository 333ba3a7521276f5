from contextlib import suppress
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, expr, lit, nullifzero

from ludomart.runtime.session import run_concurrently
from ludomart.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    to_row_tuples,
    measure_shuffle_write_bytes,
)

TABLE = "layer.table"


def test_overwrite_preserves_snapshot_for_existing_readers(spark, warehouse):
    snapshot_df = warehouse.overwrite(TABLE, spark.range(3))
    warehouse.overwrite(TABLE, spark.range(5))
    assert (snapshot_df.count(), warehouse.read(TABLE).count()) == (3, 5)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.overwrite(TABLE, spark.range(3))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.overwrite(TABLE, failing_df)
    assert_rows_equal(Warehouse(spark, warehouse.root).read(TABLE), spark.range(3))


def test_staged_tables_and_metadata_are_published_atomically(spark, warehouse):
    staged = warehouse.stage_all({"a.x": spark.range(1), "a.y": spark.range(2)})
    assert warehouse.find("a.x") is None
    with pytest.raises(LookupError, match="a.y"):
        warehouse.read("a.y")
    warehouse.publish(*staged.values(), batch=7)
    assert (warehouse.versions(), warehouse.note("batch")) == (staged, 7)


def test_append_writes_only_new_rows(spark, warehouse):
    old_files = warehouse.overwrite(TABLE, spark.range(3)).inputFiles()
    warehouse.publish(warehouse.appended(warehouse.stage(TABLE, spark.range(3, 5))))
    assert_rows_equal(warehouse.read(TABLE), spark.range(5))
    assert set(old_files) < set(warehouse.read(TABLE).inputFiles())


def test_rejects_schema_or_format_mismatch(spark, warehouse):
    warehouse.overwrite(TABLE, spark.range(3))
    with pytest.raises(ValueError, match="differ in the columns.*id.*other"):
        warehouse.stage_upsert(TABLE, spark.range(1).toDF("other"), ["other"])
    with pytest.raises(ValueError, match="stored as parquet"):
        warehouse.appended(
            Warehouse(spark, warehouse.root, "orc").stage(TABLE, spark.range(1))
        )


def test_upsert_rewrites_only_affected_buckets_and_leaves_no_stale_rows(spark):
    def make_df(count, revision):
        key = nullifzero("id").alias("key")
        value = F.hash("id", lit(revision)).alias("value")
        return spark.range(count, numPartitions=1).select(key, value)

    warehouse = Warehouse(spark, bucket_by={TABLE: "key"}, buckets=16)
    expected = dict(to_row_tuples(warehouse.overwrite(TABLE, make_df(1000, 0))))
    for revision, (count, affected_buckets) in enumerate([(1, 1), (0, 0), (1100, 16)]):
        updates_df = make_df(count, revision + 1)
        old_files = set(warehouse.read(TABLE).inputFiles())
        assert (
            len(warehouse.find_near(TABLE, updates_df).inputFiles()) == affected_buckets
        )
        warehouse.publish(warehouse.stage_upsert(TABLE, updates_df, ["key"]))
        expected |= to_row_tuples(updates_df)
        current_files = warehouse.read(TABLE).inputFiles()
        assert len(old_files - set(current_files)) == affected_buckets
        assert_rows_equal(spark.read.parquet(*current_files), expected.items())

    warehouse.publish(
        warehouse.stage_upsert(TABLE, make_df(0, 0), ["key"], removed=make_df(1100, 0))
    )
    assert warehouse.read(TABLE).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_upsert_into_large_table_does_not_shuffle_unchanged_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    keys_df = spark.range(100_000).select(nullifzero("id").alias("key"))
    table_df = warehouse.overwrite(
        TABLE, keys_df.withColumn("text", expr("sha2(string(key), 512)"))
    )
    expected = dict(to_row_tuples(table_df))
    full_shuffle_bytes = measure_shuffle_write_bytes(
        spark, table_df.repartition(8).toArrow
    )
    for revision in ("makes the buckets", "keeps them"):
        updates_df = spark.createDataFrame(
            [(key, revision) for key in (None, 7, -1)], table_df.schema
        )
        upsert = partial(warehouse.stage_upsert, TABLE, updates_df, ["key"])
        assert measure_shuffle_write_bytes(spark, upsert) < full_shuffle_bytes / 100
        warehouse.publish(upsert())
        expected |= to_row_tuples(updates_df)
        assert_rows_equal(warehouse.read(TABLE), expected.items())
        assert set(to_row_tuples(updates_df)) < set(
            to_row_tuples(warehouse.find_near(TABLE, updates_df))
        )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_concurrent_writes_are_not_silently_lost(spark, warehouse):
    def publish_many(writer_id):
        writer = Warehouse(spark, warehouse.root)
        published = []
        for note_key in (f"{writer_id} {i}" for i in range(12)):
            with suppress(ConcurrentWriteError):
                writer.publish(**{note_key: True})
                published.append(note_key)
        return published

    published = sum(
        run_concurrently(spark, *[partial(publish_many, name) for name in "abcd"]), []
    )
    assert published and all(map(warehouse.note, published))


def test_publish_rejects_upsert_based_on_stale_version(spark, warehouse):
    warehouse.overwrite(TABLE, spark.range(3))
    stale_upsert = warehouse.stage_upsert(TABLE, spark.range(1), ["id"])
    warehouse.overwrite(TABLE, spark.range(5))
    with pytest.raises(ConcurrentWriteError, match="has changed"):
        warehouse.publish(stale_upsert)


def test_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    spark.sql(f"CREATE DATABASE taken_layer LOCATION '{tmp_path}'")
    spark.range(2).write.saveAsTable(f"taken_{TABLE}")
    with pytest.raises(ValueError, match="managed table"):
        Warehouse(spark, name="taken").overwrite(TABLE, spark.range(3))
    assert spark.table(f"taken_{TABLE}").count() == 2


def test_partitioned_table_preserves_columns_and_supports_partition_pruning(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "orc", partition_by={TABLE: ["year"]})
    input_df = spark.createDataFrame(
        [(1999, "a"), (None, "b")], "year int, name string"
    )
    warehouse.overwrite(TABLE, input_df.limit(0))
    warehouse.publish(warehouse.appended(warehouse.stage(TABLE, input_df)))
    table_df = Warehouse(spark, str(tmp_path)).read(TABLE)
    assert_rows_equal(table_df, input_df)
    assert "PartitionFilters: [isnotnull(year" in get_executed_plan(
        table_df.filter("year = 1999")
    )


def test_detail_counts_only_current_data_files(spark, warehouse):
    warehouse.overwrite(TABLE, spark.range(500))
    table_df = warehouse.overwrite(TABLE, spark.range(10, numPartitions=2))
    size_bytes = sum(
        Path(urlparse(uri).path).stat().st_size for uri in table_df.inputFiles()
    )
    assert to_row_tuples(warehouse.detail(TABLE)) == [
        ("table", "parquet", 2, size_bytes, 10)
    ]


def test_unused_folders_lists_replaced_and_unpublished_folders(spark, warehouse):
    replaced, unpublished = (warehouse.stage(TABLE, spark.range(30)) for _ in range(2))
    warehouse.publish(replaced)
    warehouse.publish(bucketed := warehouse.stage_upsert(TABLE, spark.range(1), ["id"]))
    warehouse.publish(current := warehouse.stage_upsert(TABLE, spark.range(1), ["id"]))
    (old_bucket,) = set(bucketed.folders) - set(current.folders)
    unused = [*replaced.folders, *unpublished.folders, old_bucket]
    assert warehouse.unused_folders() == sorted(
        f"{warehouse.root}/{folder}" for folder in unused
    )
