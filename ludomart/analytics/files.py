"""Pre-load validation of incoming CSV files.

`exports` has one row per file, with its `file_id` and full `content`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    when,
)

from ludomart.functions import csv_text
from ludomart.functions.text import ascii_lower
from ludomart.operators.joins import enrich_with_lookup
from ludomart.schema import RAW_COLUMNS


def compare_headers(exports: DataFrame) -> DataFrame:
    """Compare each file's header with the expected schema by column position."""
    names = csv_text.fields(csv_text.header_line(col("content")))
    columns = exports.select("file_id", posexplode(names).alias("index", "column_name"))
    expected = get(lit(list(RAW_COLUMNS)), "index")
    return columns.select(
        "file_id",
        (col("index") + 1).alias("position"),
        "column_name",
        expected.alias("expected_name"),
        coalesce(col("column_name") == expected, lit(False)).alias("matches"),
    )


def malformed_records(exports: DataFrame) -> DataFrame:
    """Return records that a permissive reader would pad, truncate or misparse, with line numbers."""
    content = col("content")
    lines = exports.withColumn(
        "header_no", csv_text.header_line_number(content)
    ).select(
        "file_id",
        "header_no",
        posexplode(csv_text.lines(content)).alias("index", "line"),
    )
    line = col("line")
    line_no = col("index").cast("bigint") + 1
    records = lines.filter((line_no > col("header_no")) & ~csv_text.is_blank(line))
    return records.select(
        "file_id",
        line_no.alias("line_no"),
        csv_text.record_problem(line, len(RAW_COLUMNS)).alias("problem"),
        csv_text.field_count(line).alias("field_count"),
        "line",
    ).filter(col("problem").isNotNull())


def digests(exports: DataFrame) -> DataFrame:
    """Compute `size_bytes` and `actual_sha256` for each file."""
    return exports.select(
        "file_id",
        octet_length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("actual_sha256"),
    )


def verify_checksums(files: DataFrame, register: DataFrame) -> DataFrame:
    """Check each file's `actual_sha256` against the register; add `recorded_sha256` and `status`.

    The status is `unlisted`, `no_checksum`, `match` or `mismatch`. Matching is case-insensitive.
    """
    recorded_checksum = col("recorded_sha256")
    entries = register.select(
        "file_id",
        col("checksum_sha256").alias("recorded_sha256"),
        lit(True).alias("_listed"),
    )
    status = (
        when(col("_listed").isNull(), "unlisted")
        .when(recorded_checksum.isNull(), "no_checksum")
        .when(ascii_lower(recorded_checksum) == col("actual_sha256"), "match")
        .otherwise("mismatch")
    )
    files = enrich_with_lookup(
        files, entries, "file_id", dict.fromkeys(["recorded_sha256", "_listed"])
    )
    return files.withColumn("status", status).drop("_listed")
