"""Bronze ingestion strategies: validated loads, incremental loads and header-based mapping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    posexplode,
    transform,
    trim,
    try_element_at,
    when,
)

from ludomart.analytics.files import verify_checksums
from ludomart.functions import csv_text
from ludomart.functions.text import ascii_lower
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.joins import broadcast_if_small, enrich_with_aggregates
from ludomart.operators.rows import union_all
from ludomart.plans import bronze
from ludomart.runtime.scratch import materialize, materialized
from ludomart.runtime.session import packed_scans
from ludomart.schema import BRONZE_SALES, RAW_COLUMNS
from ludomart.sources import landing
from ludomart.sources.warehouse import Warehouse

FILE_STATUSES = "bronze.file_verdicts"
QUARANTINED_RECORDS = "bronze.quarantined_records"
UNMAPPED_COLUMNS = "bronze.unplaced_columns"
LOAD_LOG = "bronze.load_log"

# Alternative header names that sources use for columns in the raw schema.
HEADER_SYNONYMS = {
    "title": ("name", "game"),
    "console": ("platform",),
    "total_sales": ("global_sales",),
    "pal_sales": ("eu_sales",),
}
# These columns identify the listing that a record belongs to.
REQUIRED_COLUMNS = ("title", "console")

# PyArrow and Hadoop may round file modification times differently.
_CLOCK_SKEW_SECONDS = 2


def load_verified(warehouse: Warehouse, folder: str, register: DataFrame) -> None:
    """Overwrite bronze with the well-formed records of files with a valid checksum and header.

    All other records are quarantined as the raw `line` with its `file_id` and `reason`.
    """
    staged_statuses = warehouse.stage(FILE_STATUSES, _verify_files(folder, register))
    record_error = csv_text.record_problem(col("line"), len(RAW_COLUMNS))
    reason = when(col("status") == "loaded", record_error).otherwise(col("status"))
    lines_df = (
        landing.line_scan(warehouse.spark, folder)
        .join(warehouse.load(staged_statuses), "file_id")
        .select("file_id", "line", reason.alias("reason"))
    )
    with materialized(lines_df, "judged-lines") as checked_df:
        valid_df = landing.parse_lines(checked_df.filter(col("reason").isNull()))
        rejected_df = checked_df.filter(col("reason").isNotNull())
        tables = {
            BRONZE_SALES: bronze.to_bronze_rows(valid_df, register),
            QUARANTINED_RECORDS: rejected_df,
        }
        warehouse.publish(
            staged_statuses, *warehouse.stage_all(tables).values(), **bronze.notes()
        )


def build_verification_report(warehouse: Warehouse) -> DataFrame:
    """Report each file's status and row counts from the tables written by `load_verified`."""
    entries_df = union_all(
        [
            warehouse.read(FILE_STATUSES),
            warehouse.read(BRONZE_SALES).select("file_id", lit(True).alias("accepted")),
            warehouse.read(QUARANTINED_RECORDS).select(
                "file_id", lit(False).alias("accepted")
            ),
        ]
    )
    counts_df = entries_df.groupBy("file_id", "status", "accepted").count()

    def count_records(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return aggregate_by(
        counts_df,
        ["file_id"],
        status=F.max("status"),
        records=count_records(col("accepted").isNotNull()),
        loaded_rows=count_records(col("accepted")),
        quarantined_rows=count_records(~col("accepted")),
    )


def load_new_files(
    warehouse: Warehouse, folder: str, lineage: bronze.Lineage
) -> DataFrame:
    """Append files whose id and content are both new to bronze, and return the added rows.

    The action for every file is logged. The rows and the log are published atomically, so an
    interrupted load is safe to retry.
    """
    spark = warehouse.spark
    if not warehouse.note("bronze_is_logged", True):
        raise RuntimeError(
            "bronze was loaded in another way, so the log cannot tell what it holds"
        )
    actions_df = _assign_file_actions(
        landing.list_files(spark, folder), folder, warehouse.find(LOAD_LOG)
    )
    actions_df = materialize(actions_df, "load-decisions")
    new_files_df = actions_df.filter(col("action") == "loaded")

    (modified_since,) = new_files_df.agg(
        F.min("modified") - _CLOCK_SKEW_SECONDS
    ).first()
    lines_df = landing.filter_modified_since(
        landing.line_scan(spark, folder), modified_since
    )
    new_ids_df = broadcast_if_small(new_files_df.select("file_id"))
    raw_df = landing.parse_lines(lines_df.join(new_ids_df, "file_id", "left_semi"))
    with packed_scans(spark):
        staged_bronze = warehouse.stage(
            BRONZE_SALES, bronze.to_bronze_rows(raw_df, lineage)
        )

    added_df = warehouse.load(staged_bronze)
    load_no = warehouse.note("loads", 0) + 1
    log_df = actions_df.join(
        added_df.groupBy("file_id").count(), "file_id", "left"
    ).select(
        lit(load_no).alias("load_no"),
        "file_id",
        "action",
        "loaded_as",
        coalesce("count", lit(0)).alias("rows_added"),
        "actual_sha256",
    )
    staged_log = warehouse.stage(LOAD_LOG, log_df)
    metadata = {"loads": load_no, **bronze.notes(logged=True)}
    warehouse.publish(
        warehouse.appended(staged_bronze), warehouse.appended(staged_log), **metadata
    )
    return added_df


def load_by_header(
    warehouse: Warehouse,
    folder: str,
    lineage: bronze.Lineage,
    synonyms: Mapping[str, Sequence[str]] = HEADER_SYNONYMS,
) -> None:
    """Overwrite bronze, mapping each file's fields to the raw schema by header name.

    Matching ignores case and surrounding spaces and accepts `synonyms`. Missing columns are null,
    but records from a file missing a required column are quarantined. Unmapped header fields are
    listed in `bronze.unplaced_columns`.
    """
    spark = warehouse.spark
    header_names = transform(
        csv_text.fields(col("header")), lambda name: ascii_lower(trim(name))
    )

    def find_position(column: str) -> Column:
        aliases = (column, *synonyms.get(column, ()))
        positions = [
            nullifzero(array_position("names", alias.lower())) for alias in aliases
        ]
        return coalesce(*positions).cast("int").alias(column)

    headers_df = landing.inspect_files(landing.list_files(spark, folder), folder)
    layouts_df = headers_df.select("file_id", header_names.alias("names"))
    layouts_df = materialize(
        layouts_df.select("*", *map(find_position, RAW_COLUMNS)), "layouts"
    )
    reason = coalesce(*[when(isnull(c), f"no_{c}_column") for c in REQUIRED_COLUMNS])
    is_valid = reason.isNull()
    aggregates = F.max(greatest(*RAW_COLUMNS)), count_if(~is_valid & isnotnull("names"))
    num_fields, num_rejected_files = layouts_df.agg(*aggregates).first()

    lines_df = landing.line_scan(spark, folder)
    fields = tuple(f"f{n}" for n in range(num_fields or 1))
    parsed_df = landing.parse_lines(lines_df, fields).select(
        "file_id", array(*fields).alias("fields")
    )
    valid_df = parsed_df.join(layouts_df.filter(is_valid), "file_id")
    mapped_columns = [
        try_element_at("fields", name).alias(name) for name in RAW_COLUMNS
    ]
    rejected_files_df = layouts_df.filter(~is_valid).select(
        "file_id", reason.alias("reason")
    )
    header_fields_df = layouts_df.select(
        "*", posexplode("names").alias("index", "column_name")
    )
    header_fields_df = header_fields_df.withColumn("position", col("index") + 1)
    is_mapped = array_contains(array_compact(array(*RAW_COLUMNS)), col("position"))
    tables = {
        BRONZE_SALES: bronze.to_bronze_rows(
            valid_df.select("file_id", *mapped_columns), lineage
        ),
        QUARANTINED_RECORDS: lines_df.join(rejected_files_df, "file_id").filter(
            lit(num_rejected_files > 0)
        ),
        UNMAPPED_COLUMNS: header_fields_df.filter(~is_mapped).select(
            "file_id", "position", "column_name"
        ),
    }
    warehouse.publish(*warehouse.stage_all(tables).values(), **bronze.notes())


def _verify_files(folder: str, register: DataFrame) -> DataFrame:
    files_df = landing.inspect_files(
        landing.list_files(register.sparkSession, folder), folder
    )
    has_expected_header = csv_text.fields(col("header")).eqNullSafe(
        lit(list(RAW_COLUMNS))
    )
    status = (
        when(col("status") != "match", col("status"))
        .when(has_expected_header, "loaded")
        .otherwise("bad_header")
    )
    return verify_checksums(files_df, register).select(
        "file_id", status.alias("status")
    )


def _assign_file_actions(
    files_df: DataFrame, folder: str, log_df: DataFrame | None
) -> DataFrame:
    """Assign each incoming file an `action` and its content's canonical file id (`loaded_as`)."""
    if log_df is None:
        return _resolve_canonical_files(landing.inspect_files(files_df, folder), [])
    loaded_df = log_df.filter(col("action") == "loaded").select(
        "file_id", "loaded_as", "actual_sha256"
    )
    skipped_df = loaded_df.join(files_df, "file_id", "left_semi")
    skipped_df = skipped_df.withColumn("action", lit("already_loaded"))
    new_files_df = landing.inspect_files(
        files_df.join(loaded_df, "file_id", "left_anti"), folder
    )
    return union_all([_resolve_canonical_files(new_files_df, [loaded_df]), skipped_df])


def _resolve_canonical_files(
    new_files_df: DataFrame, loaded_dfs: list[DataFrame]
) -> DataFrame:
    """Flag duplicate files by checksum, preferring an already loaded file, then the lowest id."""
    new_files_df = materialize(
        new_files_df.select("file_id", "modified", "actual_sha256"), "digests"
    )
    all_files_df = union_all(
        [new_files_df.withColumn("loaded_as", lit(None).cast("bigint")), *loaded_dfs]
    )
    canonical_id = coalesce(F.min("loaded_as"), F.min("file_id"))
    canonical_df = aggregate_by(
        all_files_df, ["actual_sha256"], loaded_as=canonical_id, files=count("*")
    )
    resolved_df = enrich_with_aggregates(
        new_files_df, canonical_df, "actual_sha256", {"loaded_as": None}, size="files"
    )
    action = when(col("loaded_as") == col("file_id"), "loaded").otherwise("duplicate")
    return resolved_df.withColumn("action", action)
