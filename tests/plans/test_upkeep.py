import pytest
from pyspark.sql.functions import explode, lit, struct

from ludomart.cli import main
from ludomart.jobs import layers, quality
from ludomart.plans import audit, bronze, corrections, gold, medallion, merge
from ludomart.schema import BRONZE_UPDATES, FACT_SALES, LOAD_TIME_COLUMN, SILVER_SALES
from ludomart.sources.lookups import Lookups
from ludomart.sources.warehouse import Warehouse
from tests.catalogues import listings, updates
from tests.support import assert_rows_equal, to_row_tuples

LAYERS = ("bronze", "silver", "gold")


def built(records_df, lookups, wide_ids=False, **layout):
    warehouse = Warehouse(records_df.sparkSession, **layout)
    medallion.run(warehouse, records_df, {}, lookups, LAYERS, wide_ids)
    return warehouse


def assert_tables_equal(actual, expected):
    for table in medallion.TABLES:
        assert_rows_equal(
            actual.read(table).drop(LOAD_TIME_COLUMN),
            expected.read(table).drop(LOAD_TIME_COLUMN),
        )


@pytest.fixture(scope="module")
def sound(catalogue):
    return built(catalogue.game_listings, catalogue.lookups)


def test_withdrawing_files_in_batches_matches_rebuild_from_remaining_files(
    spark, catalogue
):
    records_df = catalogue.game_listings
    warehouse = built(records_df, catalogue.lookups)
    for first_id, last_id in [(-1, 3), (3, 5)]:
        files_df = spark.range(first_id, last_id + 1).toDF("file_id")
        corrections.withdraw_files(warehouse, files_df, catalogue.lookups)
    assert_tables_equal(
        warehouse, built(records_df.filter("file_id > 5"), catalogue.lookups)
    )
    quarantined_df = warehouse.read(corrections.WITHDRAWN_RECORDS).select(
        records_df.columns
    )
    assert_rows_equal(quarantined_df, records_df.filter("file_id <= 5"))


def test_restating_lookups_matches_full_rebuild_without_rewriting_fact_table(
    spark, catalogue, sound
):
    warehouse = built(catalogue.game_listings, Lookups.standard(spark))
    fact_version = warehouse.versions()[FACT_SALES]
    corrections.restate_lookups(warehouse, catalogue.lookups)
    assert_tables_equal(warehouse, sound)
    assert warehouse.versions()[FACT_SALES] == fact_version


def test_silver_rebuild_includes_updates_stored_in_bronze(spark, warehouse, catalogue):
    bronze.build(warehouse, listings(spark, {"total_sales": "1"}), {})
    for _ in range(2):
        bronze.append_updates(warehouse, updates(spark, {"total_sales": "2"}))
    medallion.run(warehouse, None, {}, catalogue.lookups, ["silver"])
    assert to_row_tuples(warehouse.read(SILVER_SALES), ["total_sales"]) == [(2.0,)]
    assert warehouse.read(BRONZE_UPDATES).count() == 1


@pytest.mark.parametrize("partition_by", [None, {FACT_SALES: ["year_id"]}])
def test_view_reflects_merge_in_current_and_new_sessions(
    spark, catalogue, partition_by
):
    warehouse = built(listings(spark, {}), catalogue.lookups, partition_by=partition_by)
    assert spark.table("sales_flat").count() == 1
    updates_df = updates(spark, *[{"title": f"Quest {number}"} for number in range(9)])
    merge.merge_into_gold(
        Warehouse(spark, warehouse.root), updates_df, catalogue.lookups
    )
    new_session_df = spark.newSession().table(warehouse.sql_name(gold.VIEW))
    for view_df in (spark.table("sales_flat"), new_session_df):
        assert view_df.filter("title LIKE 'Quest%'").count() == 10


def test_view_returns_checksums_unchanged(spark, warehouse, sound):
    # Synthetic checksums, most of them malformed.
    checksums = ["0a" * 32, "0A" * 32, "abc", "", "not hex", "é0", None]
    tables = sound.read_all(gold.TABLES)
    fact_df = tables[FACT_SALES].limit(1)
    tables[FACT_SALES] = fact_df.withColumn("checksum_sha256", explode(lit(checksums)))
    warehouse.publish(*warehouse.stage_all(tables).values())
    view_df = gold.publish_view(warehouse)
    assert_rows_equal(
        view_df.select("checksum_sha256"), [(checksum,) for checksum in checksums]
    )
    assert view_df.dtypes == gold.flat_view(warehouse).dtypes


def test_quality_checks_read_warehouse_tables(spark, sound, awkward):
    for job in (quality.cardinality_profile, quality.layer_reconcile):
        assert_rows_equal(job(spark, sound.root), job(spark, awkward))
    assert layers.silver_preview(spark, sound.root).count() == 5
    audit_results = audit.audit(sound).toArrow()
    assert len(audit_results) == 26 and set(audit_results["passed"].to_pylist()) == {
        True,
        None,
    }


def test_duplicate_dimension_rows_fail_integrity_check_and_audit(
    spark, warehouse, sound
):
    tables = sound.read_all(medallion.TABLES)
    tables[gold.GENRE.table] = tables[gold.GENRE.table].union(tables[gold.GENRE.table])
    warehouse.publish(*warehouse.stage_all(tables).values())
    failed_checks_df = layers.fact_self_check(spark, warehouse.root).filter(
        "NOT passed"
    )
    assert_rows_equal(
        failed_checks_df.select("check_name"), [("genre_ids",), ("view_rows",)]
    )
    with pytest.raises(SystemExit, match="genre_ids, view_rows"):
        main(["audit", warehouse.root])


def test_data_dictionary_describes_every_gold_column(sound):
    entries = audit.data_dictionary(sound).collect()
    tables = {table: df.toArrow() for table, df in sound.read_all(gold.TABLES).items()}
    for entry in entries:
        column = tables[f"gold.{entry.table_name}"].column(entry.position - 1)
        values = set(column.drop_null().to_pylist())
        bounds = (min(values, default=None), max(values, default=None))
        null_bounds = (None, None)
        is_numeric = entry.data_type in ("int", "double")
        is_string = entry.data_type == "string"
        assert (entry.null_count, entry.distinct_count) == (
            column.null_count,
            len(values),
        )
        assert (entry.min_number, entry.max_number) == (
            bounds if is_numeric else null_bounds
        )
        assert (entry.min_text, entry.max_text) == (
            bounds if is_string else null_bounds
        )
    roles = [entry.role for entry in entries]
    assert [*map(roles.count, ("primary_key", "foreign_key", "measure"))] == [6, 5, 6]
    assert len(entries) == 34


def test_rebuilt_dimension_inherits_wide_ids_from_star_schema(
    spark, catalogue, awkward
):
    warehouse = built(
        listings(spark, {"genre": "Flight"}), catalogue.lookups, wide_ids=True
    )
    layers.dim_genre(spark, awkward, warehouse.root)
    assert to_row_tuples(gold.flat_view(warehouse, ["genre"])) == [("Flight",)]


def test_flat_view_plan_has_no_aggregation_or_broadcast_hint(sound):
    plan = (
        gold.flat_view(sound).select(struct("*"))._jdf.queryExecution().optimizedPlan()
    )
    assert "Aggregate" not in str(plan) and "broadcast" not in str(plan)
