"""Read and write WARC archives as chunked DataFrames, bounding memory use for any record size.

A record spans one or more rows, each with `record_id`, `chunk_number` and a payload slice in
`data`. Each row also has `is_last`, the record's WARC `headers` and its `http_head`. Rows read from
an archive include `bytes_so_far` and `digest_so_far`, the cumulative payload size and SHA-256, so
the last row of a record describes the full payload.

Tasks access the archives through PyArrow, which must support the underlying file system.
"""

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    map_filter,
    map_from_arrays,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludomart.llm.warc_files import BrokenArchiveError, Chunk, parse, serialise
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.joins import enrich_with_lookup, enrich_with_aggregates
from ludomart.operators.ranking import top_n_per_group
from ludomart.operators.rows import union_all
from ludomart.runtime.hadoop import Folder
from ludomart.runtime.scratch import materialize
from ludomart.sources.file_tasks import open_folder

CHUNK_BYTES = 64 << 10
PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = (
    "record_id string, chunk_number int, is_last boolean, headers map<string, string>, "
    "http_head binary, data binary"
)
READ_SCHEMA = (
    f"{CHUNK_SCHEMA}, bytes_so_far bigint, digest_so_far string, archive string"
)

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 256


def page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` into the ordered chunks of one WARC record.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls
    last) becomes the response record, and the rest, including duplicate rows, become revisits.
    Null html becomes an empty payload and a null url becomes `about:blank`. Other columns are
    ignored, and empty input produces no chunks. Each task shuffles at most one copy of a payload,
    so a frequently fetched page does not become a hot key.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    hashed_pages = pages.select(
        struct(isnull("page_id"), col("page_id").alias("id"), url.alias("url")).alias(
            "page"
        ),
        sha2(payload, 256).alias("digest"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    is_large = col("size") >= min_revisit_bytes
    index_columns = {
        "payload": when(~is_large, col("payload")),
        "row": monotonically_increasing_id(),
    }
    page_index = materialize(hashed_pages.withColumns(index_columns), "pages")

    first_page = F.min(struct("page", "row"))
    digest_stats = aggregate_by(
        page_index.where(is_large), ["digest"], first=first_page, copies=count("*")
    )
    duplicate_digests = digest_stats.where("copies > 1")
    enriched = enrich_with_aggregates(
        page_index.where(is_large),
        duplicate_digests,
        "digest",
        {"first": None},
        "copies",
    )
    responses = top_n_per_group(
        hashed_pages.where(is_large), ["digest"], ["page"], 1
    ).drop("position")
    records = union_all(
        [responses, page_index.where(~is_large), enriched.where("row != first.row")]
    )
    return _split_into_chunks(records, chunk_bytes, captured_at or datetime.now(UTC))


def write_archives(
    chunks: DataFrame, folder: str, in_order: bool = False, gzip_level: int = 4
) -> None:
    """Stream chunks into an empty or new folder, as one `.warc.gz` file per task.

    Chunks are repartitioned and sorted by record unless `in_order` is set; the output of
    `page_chunks` and `read_archives` is already ordered. A file is only visible once complete, and
    a retried task overwrites its own output. A missing or duplicate chunk fails the job.
    """
    target = Folder(chunks.sparkSession.sparkContext, folder)
    target.create()
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = serialise(_rows(batches), gzip_level)
        if (first_part := next(parts, None)) is not None:
            fs, path = open_folder(uri)
            temp_path = f"{path}/.draft-{uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as stream:
                for part in chain([first_part], parts):
                    stream.write(part)
            filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
            fs.move(temp_path, f"{path}/{filename}")
            yield pa.record_batch({"archive": [filename]})

    chunks = chunks.to(StructType.fromDDL(CHUNK_SCHEMA))
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_number"
        )
    chunks.mapInArrow(write_partition, "archive string").write.format("noop").mode(
        "append"
    ).save()


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files as chunks, with the file name in `archive`.

    An empty payload produces one empty chunk. A truncated record or a payload digest mismatch
    fails the job with an error that names the file.
    """
    uri = Folder(spark.sparkContext, folder).uri()
    schema = to_arrow_schema(StructType.fromDDL(READ_SCHEMA))

    def read_file_chunks(filename: str) -> Iterator[Chunk]:
        fs, path = open_folder(uri)
        try:
            with io.BufferedReader(
                fs.open_input_stream(f"{path}/{filename}"), CHUNK_BYTES
            ) as stream:
                yield from (
                    chunk | {"archive": filename}
                    for chunk in parse(stream, chunk_bytes)
                )
        except (BrokenArchiveError, OSError) as error:
            error.add_note(f"in the archive {filename}")
            raise

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for chunk in chain.from_iterable(
            read_file_chunks(file["name"]) for file in _rows(batches)
        ):
            buffer.append(chunk)
            buffered_bytes += len(chunk["data"])
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    filenames = files.select(substring_index("path", "/", -1).alias("name"))
    return filenames.mapInArrow(read_partition, READ_SCHEMA)


def record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record from `read_archives`, with its full payload size and digest.

    The columns are `record_id`, `archive`, `record_type`, `url`, `page_id`, `payload_bytes`,
    `payload_digest` and `refers_to`. A revisit inherits the original record's size and digest, and
    `refers_to` is the original's page id. All three are null if the original is not in `chunks`.
    """
    headers = col("headers")
    records = chunks.where("is_last").select(
        "record_id",
        "archive",
        headers["WARC-Type"].alias("record_type"),
        headers["WARC-Target-URI"].alias("url"),
        headers[PAGE_ID_HEADER].try_cast("bigint").alias("page_id"),
        headers["WARC-Refers-To"].alias("original"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    )
    records = materialize(records, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    payload_columns = ("payload_bytes", "payload_digest")
    originals = non_revisits.withColumns(
        {"original": col("record_id"), "refers_to": col("page_id")}
    )
    defaults = dict.fromkeys([*payload_columns, "refers_to"])
    revisits = enrich_with_lookup(
        records.where(is_revisit).drop(*payload_columns),
        originals,
        "original",
        defaults,
    )
    return union_all([non_revisits, revisits]).drop("original")


def _split_into_chunks(
    records: DataFrame, chunk_bytes: int, captured_at: datetime
) -> DataFrame:
    """Build each record's WARC headers and split its payload into chunks.

    Record ids derive from the digest for responses that can be revisited, otherwise the row id.
    """
    crawl_id = lit(uuid4().hex)

    def make_record_id(key: Column) -> Column:
        hex_digest = md5(concat(crawl_id, key))
        uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = isnotnull("first")
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    payload = coalesce("payload", lit(b""))
    http_head = format_string(_HTTP_HEAD, "size").cast("binary")
    record_id = make_record_id(coalesce(col("row").cast("string"), "digest"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": col("page.url"),
        PAGE_ID_HEADER: col("page.id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, make_record_id(col("digest"))),
        "WARC-Refers-To-Target-URI": col("first.page.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length(http_head).cast("bigint") + length(payload)).cast(
            "string"
        ),
    }
    headers = map_from_arrays(lit(list(fields)), array(*fields.values()))
    last_index = greatest(ceil(length(payload) / chunk_bytes) - 1, lit(0)).cast("int")
    chunk_number = col("chunk_number")
    return records.withColumn(
        "chunk_number", explode(sequence(lit(0), last_index))
    ).select(
        record_id.alias("record_id"),
        chunk_number,
        (chunk_number == last_index).alias("is_last"),
        map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        http_head.alias("http_head"),
        substring(payload, chunk_number * chunk_bytes + 1, chunk_bytes).alias("data"),
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        rows_per_slice = max(
            1, len(batch) * _BATCH_BYTES // max(batch.nbytes, _BATCH_BYTES)
        )
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()
