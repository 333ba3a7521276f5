"""Input tables, read with explicit schemas."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ludomart.operators.joins import broadcast_if_small, enrich_with_lookup
from ludomart.schema import LINEAGE_COLUMNS, RAW_COLUMNS, build_string_schema
from ludomart.sources.lookups import ALIAS_COLUMNS, PLATFORM_MAP_COLUMNS, Lookups

UPDATE_SCHEMA = f"update_id bigint, changed_at timestamp, received_at timestamp, {build_string_schema(RAW_COLUMNS)}"


@dataclass(frozen=True)
class Catalogue:
    """A folder with one Parquet file or folder, `<table>.parquet`, per input table.

    Tables are read lazily, so only those that a job accesses need to exist.
    """

    spark: SparkSession
    folder: str

    @property
    def game_listings(self) -> DataFrame:
        """Raw records already parsed from their source files."""
        return self._read(
            "game_listings", f"file_id bigint, {build_string_schema(RAW_COLUMNS)}"
        )

    @property
    def listing_updates(self) -> DataFrame:
        """New and corrected raw records. Rows with the same `update_id` are duplicates."""
        return self._read("listing_updates", UPDATE_SCHEMA)

    @property
    def export_files(self) -> DataFrame:
        """The full contents of CSV files awaiting ingestion."""
        return self._read("export_files", "file_id bigint, content string")

    @property
    def source_files(self) -> DataFrame:
        """The registry of collected files, with their lineage and checksums."""
        schema = f"file_id bigint, {build_string_schema(LINEAGE_COLUMNS)}, collected_at timestamp"
        return self._read("source_files", schema)

    @property
    def platform_map(self) -> DataFrame:
        """Canonical name and family of each curated platform code."""
        return self._read("platform_map", build_string_schema(PLATFORM_MAP_COLUMNS))

    @property
    def publisher_aliases(self) -> DataFrame:
        """The curated mapping from publisher name to publisher group."""
        return self._read("publisher_aliases", build_string_schema(ALIAS_COLUMNS))

    @property
    def lookups(self) -> Lookups:
        """The platform and publisher alias lookup tables."""
        return Lookups(self.platform_map, self.publisher_aliases)

    def exports_split_at(self, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
        """Split the export files into those collected before `cutoff` and all others."""
        is_early = (col("collected_at") < cutoff).alias("is_early")
        early_flags = broadcast_if_small(self.source_files.select("file_id", is_early))
        exports = enrich_with_lookup(
            self.export_files, early_flags, "file_id", {"is_early": lit(False)}
        )
        return exports.filter("is_early"), exports.filter("NOT is_early")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
