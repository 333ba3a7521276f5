"""Jobs that validate incoming CSV files and ingest them into bronze."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ludomart.analytics import files
from ludomart.plans import bronze, intake, survey
from ludomart.runtime.scratch import new_scratch_path
from ludomart.schema import BRONZE_SALES
from ludomart.sources import landing
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.warehouse import Warehouse

FIRST_LOAD_UNTIL = datetime(2025, 4, 15, tzinfo=UTC)


def csv_header_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each file's header with the expected column names, by position.

    The default load maps fields by position, so swapped columns would otherwise go unnoticed.
    """
    return files.compare_headers(Catalogue(spark, folder).export_files)


def csv_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """List malformed records that the permissive bronze load would pad, truncate or misparse.

    Each record includes its file and line number so that it can be reported to the source.
    """
    return files.malformed_records(Catalogue(spark, folder).export_files)


def checksum_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each file's SHA-256 digest with the checksum recorded at collection time.

    A mismatch means that the file has since been truncated or modified.
    """
    catalogue = Catalogue(spark, folder)
    return files.verify_checksums(
        files.digests(catalogue.export_files), catalogue.source_files
    )


def landing_survey(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Land all files and count their bytes, records and defects, grouped by header.

    Nothing is loaded into bronze. Each file and each malformed record is listed in a report table.
    """
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    survey.store_reports(
        warehouse,
        landing.write_landing_files(catalogue.export_files),
        catalogue.source_files,
    )
    return survey.summarize_by_header(warehouse)


def bronze_ingest(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Land all files and load them into bronze as strings, adding lineage and a load timestamp."""
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    bronze.build(
        warehouse,
        landing.write_landing_files(catalogue.export_files),
        catalogue.source_files,
    )
    return warehouse.read(BRONZE_SALES)


def header_aligned_ingest(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load bronze using each file's header, so that reordered or renamed columns map correctly."""
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    landing_path = landing.write_landing_files(catalogue.export_files)
    intake.load_by_header(warehouse, landing_path, catalogue.source_files)
    return warehouse.read(BRONZE_SALES)


def verified_ingest(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load files with a valid checksum and header, quarantine the rest, and return a report.

    The report has one row per file, with its status and its loaded and quarantined record counts.
    """
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    intake.load_verified(
        warehouse,
        landing.write_landing_files(catalogue.export_files),
        catalogue.source_files,
    )
    return intake.build_verification_report(warehouse)


def incremental_ingest(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    first_load_until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Incrementally load files collected up to a cutoff, then all files, and return the load log.

    Loads must be idempotent: a redelivered file, even under a new id, adds no duplicate records.
    """
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    landing_path = new_scratch_path(spark, "landing")
    for batch in catalogue.exports_split_at(first_load_until):
        intake.load_new_files(
            warehouse,
            landing.write_landing_files(batch, landing_path),
            catalogue.source_files,
        )
    return warehouse.read(intake.LOAD_LOG).drop("actual_sha256")
