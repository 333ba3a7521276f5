import pytest

from ludomart.plans import merge, silver
from ludomart.schema import RAW_COLUMNS, SILVER_SALES
from tests.support import assert_rows_equal, measure_shuffle_write_bytes


def records(spark, num_rows: int, sales_expr: str):
    """Generate synthetic raw records with incompressible `img` values."""
    column_exprs = dict.fromkeys(RAW_COLUMNS, "string(NULL)") | {
        "img": "concat(sha2(string(id), 512), sha2(string(-1 - id), 512))",
        "title": "string(id)",
        "total_sales": f"string({sales_expr})",
    }
    select_exprs = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    return spark.range(num_rows, numPartitions=2).selectExpr(*select_exprs)


@pytest.mark.usefixtures("as_if_large")
def test_updates_are_shuffled_once_and_must_outrank_existing_record(
    spark, warehouse, catalogue
):
    warehouse.overwrite(
        SILVER_SALES, silver.to_silver_rows(records(spark, 3, "id"), catalogue.lookups)
    )
    updates_df = records(spark, 5000, "1")
    changed_df = merge.get_changed_rows(warehouse, updates_df, catalogue.lookups)
    baseline_bytes = measure_shuffle_write_bytes(
        spark, updates_df.repartition("title").toArrow
    )
    assert measure_shuffle_write_bytes(spark, changed_df.toArrow) < 1.5 * baseline_bytes
    assert_rows_equal(
        changed_df.select("title"), [(str(n),) for n in range(5000) if n not in (1, 2)]
    )
