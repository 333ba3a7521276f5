from ludomart.operators.correlation import compute_correlations
from tests.support import assert_rows_equal


def test_pearson_and_spearman_correlations(spark):
    groups = {
        "curved": [(1, 1), (2, 2), (3, 6)],
        "tied": [(1, 3), (1, 2), (2, 1)],
        "constant": [(0.1, 1), (0.1, 2), (0.1, 3)],
        "single": [(1, 1)],
    }
    rows = [
        (name, float(x), float(y)) for name, points in groups.items() for x, y in points
    ]
    df = spark.createDataFrame(rows, "group string, x double, y double")
    actual = compute_correlations(df, ["group"], "x", "y")
    assert_rows_equal(
        actual,
        [
            ("curved", 3, 5 / 28**0.5, 1.0),
            ("tied", 3, -(0.75**0.5), -(0.75**0.5)),
            ("constant", 3, None, None),
            ("single", 1, None, None),
        ],
    )
