"""Readers and writers for the landing folder, which holds CSV files awaiting ingestion.

A file named `<number>.csv` uses that number as its `file_id`; any other uses a hash of its name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    from_csv,
    inline,
    lit,
    octet_length,
    replace,
    substring_index,
    unix_seconds,
    url_decode,
    when,
    xxhash64,
)

from ludomart.functions import csv_text
from ludomart.runtime.hadoop import Folder
from ludomart.runtime.scratch import new_scratch_path
from ludomart.schema import RAW_COLUMNS, build_string_schema
from ludomart.sources import file_tasks

CSV_DIALECT = {
    # Quotes are escaped by doubling them; a backslash is an ordinary character.
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # The parser reads one line at a time, but by default allocates a 2 MB buffer per file.
    "inputBufferSize": "32768",
}

# Lines never contain a carriage return, so these options read each line as a single field.
_WHOLE_LINE_OPTIONS = {**CSV_DIALECT, "header": "true", "sep": "\r\r", "quote": "\r"}

# The parser fails above this field count, so longer lines are truncated to the schema's fields.
_MAX_PARSER_FIELDS = 20_480

# By default a file stream skips files that are a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def write_landing_files(files: DataFrame, folder: str | None = None) -> str:
    """Write each (`file_id`, `content`) row as a file, byte for byte, from the executors.

    Returns the folder, which defaults to a new scratch folder. Task retries are idempotent.
    """
    folder = folder or new_scratch_path(files.sparkSession, "landing")
    target = Folder(files.sparkSession.sparkContext, folder)
    target.create()
    named_files = files.select(
        format_string("%d.csv", "file_id").alias("name"), "content"
    )
    written_files = named_files.mapInArrow(
        file_tasks.make_write_task(target.uri()), "name string"
    )
    written_files.write.format("noop").mode("append").save()
    return folder


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List `file_id`, `name` and `modified` (epoch seconds) for a file or a folder's files.

    Empty files are included. The listing runs in a task and is recomputed for every action.
    """
    list_task = file_tasks.make_list_task(Folder(spark.sparkContext, path).uri())
    files = spark.range(1, numPartitions=1).mapInArrow(
        list_task, "name string, modified bigint"
    )
    return files.select(_file_id(col("name")), "*")


def inspect_files(files: DataFrame, path: str) -> DataFrame:
    """Add `size_bytes`, `actual_sha256` and `header` to `list_files` rows in a single pass.

    Files are streamed because Spark's binary file source would load each into memory, reject
    those over 2 GiB and skip empty ones.
    """
    return _repartition_by_file(files).mapInArrow(
        file_tasks.make_inspect_task(
            Folder(files.sparkSession.sparkContext, path).uri()
        ),
        f"{files.schema.toDDL()}, size_bytes bigint, actual_sha256 string, header string",
    )


def read_numbered_lines(files: DataFrame, path: str) -> DataFrame:
    """Read the same records as `line_scan` plus `line_no`, streaming each file in a single task."""
    read_task = file_tasks.make_read_lines_task(
        Folder(files.sparkSession.sparkContext, path).uri()
    )
    return _repartition_by_file(files).mapInArrow(
        read_task, "file_id bigint, line_no bigint, line string"
    )


def csv_scan(
    spark: SparkSession, path: str, columns: tuple[str, ...] = RAW_COLUMNS
) -> DataFrame:
    """Read CSV files that have a header row into untrimmed string columns, plus `file_id`.

    Fields map to `columns` by position: missing fields become null and any number of extra fields
    are dropped. Large files are split across tasks.
    """
    return parse_lines(line_scan(spark, path), columns)


def filter_modified_since(lines: DataFrame, epoch_seconds: int | None) -> DataFrame:
    """Filter a `line_scan` to files modified at or after `epoch_seconds`. None matches no files.

    Spark pushes this filter down to the file listing, so excluded files are never opened.
    """
    return lines.filter(
        unix_seconds("_metadata.file_modification_time") >= lit(epoch_seconds)
    )


def line_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the same records as `csv_scan`, each as an unparsed `line`."""
    return _with_file_id(
        spark.read.options(**_WHOLE_LINE_OPTIONS).csv(path, schema="line string")
    )


def parse_lines(lines: DataFrame, columns: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Parse `line_scan` rows into `columns`, as described in `csv_scan`."""
    line = col("line")
    max_fields = max(_MAX_PARSER_FIELDS, len(columns) + 1)
    parser_input = when(octet_length(line) < max_fields - 1, line)
    parser_input = parser_input.otherwise(csv_text.first_fields(line, len(columns)))
    record = from_csv(
        parser_input,
        build_string_schema(columns),
        {**CSV_DIALECT, "maxColumns": str(max_fields)},
    )
    return lines.select("file_id", inline(array(record)))


def read_csv_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream incoming files, parsed as in `csv_scan`, passing `options` to Spark's file source."""
    reader = spark.readStream.options(
        **{**_WHOLE_LINE_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS, **options}
    )
    return parse_lines(_with_file_id(reader.csv(folder, schema="line string")))


def _repartition_by_file(files: DataFrame) -> DataFrame:
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_id"
    )


def _with_file_id(records: DataFrame) -> DataFrame:
    return records.select(_file_id(col("_metadata.file_name"), encoded=True), "*")


def _file_id(name: Column, encoded: bool = False) -> Column:
    numeric_stem = substring_index(name, ".", 1).try_cast("bigint")
    parsed_id = when(name.rlike(r"\A(?:0|-?[1-9][0-9]*)\.csv\z"), numeric_stem)
    decoded_name = url_decode(replace(name, lit("+"), lit("%2B"))) if encoded else name
    return coalesce(parsed_id, xxhash64(decoded_name)).alias("file_id")
