"""Small test catalogues. All names, values and defects in them are synthetic."""

import csv
import hashlib
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ludomart.schema import LINEAGE_COLUMNS, RAW_COLUMNS, SALES_COLUMNS

BASE_TIME = datetime(2025, 4, 1, tzinfo=UTC)
HEADER = ",".join(RAW_COLUMNS)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RAW_FIELDS = dict.fromkeys(RAW_COLUMNS, pa.string())
SCHEMAS = {
    "game_listings": {"file_id": pa.int64(), **_RAW_FIELDS},
    "listing_updates": {
        "update_id": pa.int64(),
        "changed_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        **_RAW_FIELDS,
    },
    "export_files": {"file_id": pa.int64(), "content": pa.string()},
    "source_files": {
        "file_id": pa.int64(),
        **dict.fromkeys(LINEAGE_COLUMNS, pa.string()),
        "collected_at": _TIMESTAMP_TYPE,
    },
    "platform_map": dict.fromkeys(
        ("platform_code", "platform", "platform_family"), pa.string()
    ),
    "publisher_aliases": dict.fromkeys(("publisher", "publisher_group"), pa.string()),
}

PLATFORMS = [
    ("A1", "Alpha", "First"),
    ("A2", "Alpha", "First"),
    ("B", "Beta", "Second"),
    ("b-1", "Beta One", "Second"),
    ("B1", "Beta Uno", "Second"),
    ("0900", "Digits", "Outro"),
]
# Covers an alias chain, a cycle with an incoming edge, and a self-reference.
ALIASES = [
    ("Kestrel Games", "Kestrel"),
    ("kestrel games", "Kestrel"),
    ("Kestrel", "Raptor Holdings"),
    ("Raptor Holdings", "Sky Trust"),
    ("Marten Soft", "Loop C"),
    ("Loop C", "Loop A"),
    ("Loop A", "Loop B"),
    ("Loop B", "Loop C"),
    ("Ouroboros", "Ouroboros"),
]

_TITLES = [
    *[f"Quest {number}" for number in range(120)],
    *(
        None,
        "",
        "   ",
        "\tQuest 1",
        "quest  2 ",
        "QUEST 3!",
        "Quest\N{NO-BREAK SPACE}4",
        "?!",
    ),
    *('Say "hi", ok', "back\\slash", "#hash", "café", "cafe\u0301", "Ｚ", "\U0001f3b2"),
    "Long " * 900,
]
_PLATFORM_CODES = [
    "A1",
    "A2",
    "B",
    "B1",
    "0900",
    " A1 ",
    "a1",
    "b1",
    "ZZ",
    "Alpha",
    "B\t",
    "",
    "  ",
    None,
]
_GENRES = ["Brawler"] * 5 + ["Flight", "Misc", "Misc ", "misc", "", None]
_COMPANIES = [
    *[name for name, _ in ALIASES],
    *(
        "Kestrel Game",
        "Kestrel Gamez",
        "KESTREL GAMES",
        "Kestrel Gmaes",
        "Marten Sooft",
        "Loop",
    ),
    *(
        "Martén Soft",
        "Ouroboros\U0001f3b2",
        "Unknown Worlds",
        "\tUnknown",
        " uNKnown ",
        "",
    ),
    *("Unknown", None),
]
_IMAGE_PATHS = [
    *[f"/c/{number}.jpg" for number in range(600)],
    "",
    " ",
    "/c/DEFAULT.jpg?v=2",
]
_SALES_VALUES = "0 0.01 0.025 0.05 0.1 0.2 0.25 0.3 1.005 2.5 00.30 40".split()
_DIRTY_SALES_VALUES = [
    "-0",
    "-0.5",
    "1,5",
    "+1",
    ".5",
    "5.",
    "1e2",
    "NaN",
    " 1",
    "８",
    "",
    *[None] * 5,
]
_SCORES = [
    "0",
    "5.99",
    "6",
    "7.5",
    "8.95",
    "9",
    "9.25",
    "10",
    "10.1",
    "-1",
    "tbd",
    None,
    None,
]
_DATES = [
    *[
        f"{day}-{year}"
        for day in ("01-01", "15-06", "31-12")
        for year in (1999, 2000, 2009, 2010)
    ],
    *(
        "02-03-1979",
        "29-02-1980",
        " 04-05-2003 ",
        "06-07-2019",
        "08-09-2024",
        "10-11-2025",
    ),
    *("10-10-1582", "01-02-0199", "05-05-9999"),
    *("29-02-1900", "1-2-2020", "00-00-0000", "TBA", None),
]


def table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an input table from tuples or mappings. Columns missing from a mapping are null."""
    columns = SCHEMAS[name]
    records = [
        r if isinstance(r, Mapping) else dict(zip(columns, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def listings(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of raw listings. Rows default to duplicates of one listing in one file."""
    defaults = {"file_id": 1, "title": "Quest", "console": "A1"}
    return spark.createDataFrame(
        table("game_listings", [{**defaults, **row} for row in rows])
    )


def updates(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of raw updates.

    By default, updates target the default listing of `listings`, arrive on time and have
    sequential IDs starting at 1.
    """
    defaults = {
        "title": "Quest",
        "console": "A1",
        "changed_at": BASE_TIME,
        "received_at": BASE_TIME,
    }
    records = [
        {"update_id": update_id, **defaults, **row}
        for update_id, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(table("listing_updates", records))


def write(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write a catalogue as Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def to_csv_text(
    records: Iterable[Mapping], header: str = HEADER, end: str = "\n", **dialect
) -> str:
    """Serialize records to CSV text with a header line."""
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=end, **dialect)
    writer.writerows([record.get(name) for name in RAW_COLUMNS] for record in records)
    return header + end + buffer.getvalue()


def write_edge_case_catalogue(folder: Path, seed: int = 0) -> str:
    """Write a catalogue with ties, nulls, malformed data and a hot key on a third of the rows."""
    rng = random.Random(seed)
    listing_rows = [
        {"file_id": rng.randrange(-1, 6), **_random_record(rng)} for _ in range(1500)
    ]
    update_rows = [_random_update(rng, update_id) for update_id in range(600)]
    exports = dict(enumerate(_random_csv_files(rng), 100))
    checksums = {
        file_id: hashlib.sha256(text.encode()).hexdigest()
        for file_id, text in exports.items()
    }
    checksums |= {
        1: "ab",
        2: None,
        101: checksums[101].upper(),
        113: None,
        114: "0" * 64,
    }
    del checksums[115]
    source_file_rows = [
        {
            "file_id": file_id,
            "source_file": f"page {file_id % 3}.csv",
            "source_name": rng.choice(["Almanac", None]),
            "checksum_sha256": checksum,
            "collected_at": BASE_TIME + timedelta(days=14 - file_id % 2),
        }
        for file_id, checksum in checksums.items()
    ]
    return write(
        folder,
        game_listings=listing_rows
        + listing_rows[:60]
        + [{**row, "file_id": 7} for row in listing_rows[40:90]],
        listing_updates=update_rows + rng.sample(update_rows, 40),
        export_files=exports.items(),
        source_files=source_file_rows,
        platform_map=PLATFORMS,
        publisher_aliases=ALIASES,
    )


def _random_record(rng: random.Random) -> dict:
    is_hot_key = rng.random() < 1 / 3
    return {
        "img": rng.choice(
            [rng.choice(_IMAGE_PATHS), "/c/default.jpg", "/c/default.jpg", None]
        ),
        "title": "Untitled" if is_hot_key else rng.choice(_TITLES),
        "console": "A1" if is_hot_key else rng.choice(_PLATFORM_CODES),
        "genre": rng.choice(_GENRES),
        "publisher": rng.choice(_COMPANIES),
        "developer": rng.choice(_COMPANIES),
        "critic_score": rng.choice(_SCORES),
        **{
            name: rng.choice(_SALES_VALUES * 3 + _DIRTY_SALES_VALUES)
            for name in SALES_COLUMNS
        },
        "release_date": rng.choice(_DATES),
        "last_update": rng.choice(
            ["01-01-2020", "02-01-2020", "31-02-2020", None, None]
        ),
    }


def _random_update(rng: random.Random, update_id: int) -> dict:
    hour = BASE_TIME + timedelta(hours=rng.choice([0, 1, 23, 49]))
    changed_at = hour + timedelta(seconds=rng.randrange(200))
    delay = timedelta(seconds=rng.choice([0, 3600, 3600.000001, 500_000]))
    record = _random_record(rng)
    if rng.random() < 0.5:
        record |= {"total_sales": "0.1", "critic_score": None, "publisher": "Kestrel"}
    timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
    return {"update_id": update_id, **timestamps, **record}


def _random_csv_files(rng: random.Random) -> list[str]:
    def generate_csv(**options) -> str:
        return to_csv_text([_random_record(rng) for _ in range(25)], **options)

    duplicate_csv = generate_csv()
    redelivered_csv = generate_csv()
    edge_case_lines = [
        "",
        " \t",
        "too,short",
        "," * 14,
        "," * 13,
        "a,b" + "," * 12 + '"open',
        '""',
        "#1,2",
    ]
    return [
        redelivered_csv,
        redelivered_csv,
        "\N{BYTE ORDER MARK}" + generate_csv(end="\r\n"),
        "\n\f\n \t\r\n" + generate_csv(end="\r").rstrip("\r"),
        generate_csv(
            header=",".join(f'"{name}"' for name in RAW_COLUMNS), quoting=csv.QUOTE_ALL
        ),
        generate_csv()
        + "\n".join([*edge_case_lines, "\x1a", "wide" + "," * 21_000, HEADER]),
        generate_csv(header=HEADER.upper()),
        generate_csv(
            header=HEADER.replace("publisher,developer", "developer,publisher")
        ),
        generate_csv(
            header=HEADER.replace("console", " platform").replace("genre", "")
            + ',"a,""b"""'
        ),
        "",
        HEADER,
        "\N{BYTE ORDER MARK}\n\n",
        "",
        duplicate_csv,
        generate_csv(),
        duplicate_csv,
    ]
