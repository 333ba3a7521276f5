import pytest
from pyspark.sql.functions import col

from ludomart.plans import silver
from ludomart.schema import LINEAGE_COLUMNS, RAW_COLUMNS
from tests.support import assert_rows_equal, measure_shuffle_write_bytes


@pytest.fixture
def stamped(spark):
    """Generate two records per listing, with two lineage variants per file and one null file ID."""
    column_exprs = dict.fromkeys(RAW_COLUMNS, "string(NULL)") | {
        "file_id": "nullif(id % 100, 7)",
        "title": "string(id % 4999)",
        "total_sales": "string(id)",
        **{
            name: f"if(id % 200 = {n}, NULL, sha2(concat(id % 200, '{name}'), 256))"
            for n, name in enumerate(LINEAGE_COLUMNS)
        },
    }
    select_exprs = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    return silver.clean_records(
        spark.range(2 * 4999, numPartitions=2).selectExpr(*select_exprs)
    )


def test_deduplication_preserves_lineage_of_retained_record(stamped):
    assert_rows_equal(
        silver.best_records_in_place(stamped),
        stamped.filter(col("total_sales") >= 4999),
    )


@pytest.mark.usefixtures("as_if_large")
def test_duplicates_are_shuffled_without_lineage_columns(spark, stamped):
    baseline_bytes = measure_shuffle_write_bytes(
        spark, stamped.repartition("title").toArrow
    )
    assert (
        measure_shuffle_write_bytes(
            spark, silver.best_records_in_place(stamped).toArrow
        )
        < baseline_bytes / 2
    )
