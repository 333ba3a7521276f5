"""Curated lookup tables that map platform codes to names and publishers to groups."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ludomart.schema import build_string_schema

PLATFORM_MAP_COLUMNS = ("platform_code", "platform", "platform_family")
ALIAS_COLUMNS = ("publisher", "publisher_group")

# Platform codes used in public sales charts, as {family: {code: canonical name}}.
STANDARD_PLATFORMS = {
    "PC": {"PC": "PC", "MS": "PC (MS-DOS)", "OSX": "MacOS", "Linux": "Linux"},
    "Mobile": {
        "And": "Android",
        "iOS": "iOS",
        "Mob": "Mobile",
        "WinP": "Windows Phone",
    },
    "PlayStation": {
        "PS": "PlayStation (PS1)",
        "PS2": "PlayStation 2",
        "PS3": "PlayStation 3",
        "PS4": "PlayStation 4",
        "PS5": "PlayStation 5",
        "PSP": "PSP",
        "PSV": "PS Vita",
        "PSN": "PlayStation Network (digital)",
    },
    "Xbox": {
        "XB": "Xbox (1995)",
        "XBL": "Xbox (Original)",
        "X360": "Xbox 360",
        "XOne": "Xbox One",
        "XS": "Xbox Series",
        "Series": "Xbox Series",
    },
    "Nintendo": {
        "NES": "Nintendo (NES)",
        "SNES": "Super Nintendo (SNES)",
        "N64": "Nintendo 64",
        "GC": "Nintendo GameCube",
        "Wii": "Wii",
        "WiiU": "Wii U",
        "DS": "DS",
        "DSi": "DSi",
        "DSiW": "DSiWare",
        "3DS": "3DS",
        "NS": "Nintendo Switch",
        "GB": "Game Boy",
        "GBC": "Game Boy Color",
        "GBA": "Game Boy Advance",
        "VC": "Virtual Console",
        "VB": "Virtual Boy",
    },
    "Atari": {"2600": "Atari 2600", "5200": "Atari 5200", "7800": "Atari 7800"},
    "Sega": {
        "GG": "Sega Game Gear",
        "GEN": "Sega Genesis / Mega Drive",
        "SAT": "Sega Saturn",
        "DC": "Sega Dreamcast",
        "S32X": "Sega 32X",
    },
    "Arcade": {"Arc": "Arcade"},
    "Multiplataforma": {"All": "Todos (multiplataforma)"},
    "Outro": {
        "PCE": "PC Engine",
        "3DO": "3DO",
        "NG": "Neo Geo",
        "WS": "WonderSwan",
        "Lynx": "Lynx",
        "PCFX": "PC-FX",
        "GIZ": "Gizmondo",
        "iQue": "iQue",
        "TG16": "TurboGrafx-16",
        "FMT": "FM Towns",
        "CD32": "Commodore CD32",
        "FDS": "Famicom Disk System",
        "BBCM": "BBC Micro",
        "CDi": "Philips CD-i",
        "ApII": "Apple II",
        "ACPC": "Amstrad CPC",
        "OR": "Oric",
        "Ouya": "Ouya",
        "C64": "Commodore 64",
        "C128": "Commodore 128",
        "ZXS": "ZX Spectrum",
        "MSX": "MSX",
        "Amig": "Amiga",
        "CV": "ColecoVision",
    },
}

# Publishers listed under multiple names in those charts, as {group: aliases}.
STANDARD_PUBLISHER_GROUPS = {
    "Electronic Arts (grupo)": ("Electronic Arts", "EA Sports", "EA Games", "EA"),
}


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for platforms (one row per code) and aliases (one row per publisher)."""

    platforms: DataFrame
    aliases: DataFrame

    @classmethod
    def standard(cls, spark: SparkSession) -> "Lookups":
        """Return the built-in lookup tables, for teams that do not maintain their own."""
        platforms = [
            (code, name, family)
            for family, names_by_code in STANDARD_PLATFORMS.items()
            for code, name in names_by_code.items()
        ]
        aliases = [
            (name, group)
            for group, names in STANDARD_PUBLISHER_GROUPS.items()
            for name in names
        ]
        return cls(
            create_lookup_table(spark, platforms, PLATFORM_MAP_COLUMNS),
            create_lookup_table(spark, aliases, ALIAS_COLUMNS),
        )


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence[str]], columns: tuple[str, ...]
) -> DataFrame:
    """Create a lookup DataFrame of string columns, using Arrow so the planner knows its size."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(
        records, pa.schema(dict.fromkeys(columns, pa.string()))
    )
    return spark.createDataFrame(arrow_table, build_string_schema(columns))
