import csv
import gzip
import hashlib
import io
import os
from itertools import product

import pytest

from ludomart.runtime.session import temporary_settings
from ludomart.schema import RAW_COLUMNS
from ludomart.sources import landing
from tests.catalogues import HEADER
from tests.support import assert_rows_equal, to_row_tuples

# All file contents in these tests, including the malformed ones, are synthetic.


def test_write_landing_files_preserves_exact_bytes(spark, tmp_path):
    contents = {-7: "\ufeffa\r\né", 8: ""}
    landing_dir = tmp_path / "in box"
    files_df = spark.createDataFrame(
        list(contents.items()), "file_id long, content string"
    )
    landing.write_landing_files(files_df, str(landing_dir))
    written = {path.name: path.read_bytes().decode() for path in landing_dir.iterdir()}
    assert written == {"-7.csv": contents[-7], "8.csv": ""}


def test_list_files_and_csv_scan_assign_same_file_id(spark, tmp_path):
    names = [
        "12.csv",
        "012.csv",
        "sales (1980-2024) + 100%.csv",
        "é.csv",
        "9" * 30 + ".csv",
    ]
    for name in [*names, "_SUCCESS", ".draft"]:
        (tmp_path / name).write_text(f"name\n{name}")
    files_df = landing.list_files(spark, str(tmp_path)).select("file_id", "name")
    assert_rows_equal(landing.csv_scan(spark, str(tmp_path), ("name",)), files_df)
    assert len(dict(to_row_tuples(files_df))) == len(names)
    assert dict(to_row_tuples(files_df))[12] == "12.csv"


def test_inspect_files_handles_empty_and_compressed_files(spark, tmp_path):
    contents = {
        "1.csv": b"",
        "2.csv": b"\xef\xbb\xbf \r\na,b\rc",
        "3.csv.gz": gzip.compress(b"x\n"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_df = landing.inspect_files(
        landing.list_files(spark, str(tmp_path)), str(tmp_path)
    )
    expected = [
        (len(content), hashlib.sha256(content).hexdigest(), header)
        for content, header in zip(contents.values(), [None, "a,b", "x"], strict=True)
    ]
    assert_rows_equal(
        files_df.select("size_bytes", "actual_sha256", "header"), expected
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_correctly_quoted_values_round_trip(spark, tmp_path, quoting):
    values = [
        "".join(chars) for n in range(5) for chars in product('a ,"\\#\t', repeat=n)
    ]
    records = [[value] * len(RAW_COLUMNS) for value in [*values, 'long "" ' * 20_000]]
    buffer = io.StringIO(newline="")
    csv.writer(buffer, quoting=quoting).writerows([RAW_COLUMNS, *records])
    (tmp_path / "1.csv").write_text(buffer.getvalue())

    expected = [(1, *[value or None for value in record]) for record in records]
    assert_rows_equal(landing.csv_scan(spark, str(tmp_path)), expected)
    assert_rows_equal(
        landing.parse_lines(landing.line_scan(spark, str(tmp_path))), expected
    )


def test_csv_scan_pads_short_records_and_truncates_long_records(spark, tmp_path):
    (tmp_path / "1.csv").write_text('\n \t\nx\n1\n\n1,2,3\n1,"open\nx\n')
    records_df = landing.csv_scan(spark, str(tmp_path), ("a", "b")).drop("file_id")
    assert to_row_tuples(records_df) == [
        ("1", None),
        ("1", "2"),
        ("1", "open"),
        ("x", None),
    ]


def test_load_tolerates_any_number_of_extra_fields(spark, tmp_path):
    extras = ",x" * 21_000
    (tmp_path / "1.csv").write_text(
        f'\f\na,b\n1,"2,""3"{extras}\n\x1a\n4,5"{extras}\n\x00 \x1a'
    )
    records_df = landing.csv_scan(spark, str(tmp_path), ("a", "b")).drop("file_id")
    assert to_row_tuples(records_df) == [("1", '2,"3'), ("4", '5"')]
    lines_df = landing.read_numbered_lines(
        landing.list_files(spark, str(tmp_path)), str(tmp_path)
    )
    assert to_row_tuples(lines_df, ["line_no"]) == [(3,), (5,)]


def test_line_scan_preserves_raw_lines(spark, tmp_path):
    lines = ['"a","b', ' "" ', '""', "\\", "#x", "," * 30_000, "a\0b"]
    (tmp_path / "1.csv").write_text("\r\n".join([HEADER, *lines]))
    assert to_row_tuples(landing.line_scan(spark, str(tmp_path))) == [
        (1, line) for line in lines
    ]


def test_csv_scan_splits_large_file_into_partitions_and_drops_only_header(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text(
        "n\r\n" + "".join(f"{number}\r\n" for number in range(5000))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        records_df = landing.csv_scan(spark, str(tmp_path), ("n",))
        assert records_df.rdd.getNumPartitions() > 5
        assert_rows_equal(records_df, [(1, str(number)) for number in range(5000)])


def test_filter_modified_since_does_not_open_older_files(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_text("not gzip, so reading it would fail")
    (tmp_path / "2.csv").write_text("n\nnew")
    os.utime(tmp_path / "1.csv.gz", (99, 99))
    os.utime(tmp_path / "2.csv", (100, 100))
    lines_df = landing.line_scan(spark, str(tmp_path))
    assert to_row_tuples(landing.filter_modified_since(lines_df, 100)) == [(2, "new")]
    assert to_row_tuples(landing.filter_modified_since(lines_df, None)) == []
