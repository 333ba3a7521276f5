"""Pre-ingestion validation of a landing folder or a single file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from ludomart.analytics.files import verify_checksums
from ludomart.functions import csv_text
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.joins import enrich_with_lookup
from ludomart.runtime.scratch import materialized
from ludomart.schema import RAW_COLUMNS
from ludomart.sources import landing
from ludomart.sources.warehouse import Warehouse

LANDED_FILES = "report.landed_files"
MALFORMED_RECORDS = "report.malformed_records"


def store_reports(warehouse: Warehouse, path: str, registry: DataFrame) -> None:
    """Store each file's header, fields, checksum status, record counts and malformed records."""
    with materialized(
        landing.list_files(warehouse.spark, path), "landed-files"
    ) as landed_files:
        lines = landing.read_numbered_lines(landed_files, path)
        line = col("line")
        problem = csv_text.record_problem(line, len(RAW_COLUMNS))
        field_count = csv_text.field_count(line).alias("field_count")
        finding = struct("line_no", "problem", field_count, line)
        # A file's valid records all aggregate into one group, so the lines are scanned only once.
        findings = aggregate_by(
            lines.withColumn("problem", problem),
            ["file_id", when(isnotnull("problem"), finding).alias("finding")],
            records=count("*"),
        )
        with materialized(findings, "findings") as materialized_findings:
            counts = {
                "records": F.sum("records"),
                "malformed_records": count("finding"),
            }
            totals = aggregate_by(materialized_findings, ["file_id"], **counts)
            files = verify_checksums(
                landing.inspect_files(landed_files, path), registry
            )
            files = enrich_with_lookup(
                files, totals, "file_id", dict.fromkeys(counts, lit(0))
            )
            header = col("header")
            fields = when(csv_text.field_count(header) > 0, csv_text.fields(header))
            reports = {
                LANDED_FILES: files.withColumn("fields", coalesce(fields, array())),
                MALFORMED_RECORDS: materialized_findings.dropna(
                    subset="finding"
                ).select("file_id", "finding.*"),
            }
            warehouse.publish(*warehouse.stage_all(reports).values())


def summarize_by_header(warehouse: Warehouse) -> DataFrame:
    """Aggregate the stored file report by header line."""
    expected_columns = lit(list(RAW_COLUMNS))
    status = col("status")
    return aggregate_by(
        warehouse.read(LANDED_FILES),
        [
            "header",
            (col("fields") == expected_columns).alias("is_declared"),
            array_join(array_except(expected_columns, "fields"), ",").alias(
                "missing_columns"
            ),
        ],
        files=count("*"),
        first_file_id=F.min("file_id"),
        **{
            name: F.sum(name) for name in ("size_bytes", "records", "malformed_records")
        },
        mismatched_files=count_if(status == "mismatch"),
        unverified_files=count_if(status.isin("unlisted", "no_checksum")),
    )
