"""Register stored tables in the Spark catalog so that any session can query them with SQL.

The tables are external, so dropping or repointing one does not affect its data files. A session
that has already read a table needs `REFRESH TABLE` to see a new version; a new session does not.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from ludomart.runtime.hadoop import Folder


def create_database(spark: SparkSession, table_name: str, path: str) -> None:
    """Create the database for a qualified table name if it does not exist."""
    location = Folder(spark.sparkContext, path).sql_literal()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {table_name.rpartition('.')[0]} LOCATION {location}"
    )


def register_external_table(
    spark: SparkSession, name: str, schema: str, storage_format: str, path_glob: str
) -> None:
    """Point an external table at the folders matching a glob, atomically where possible."""
    location = Folder(spark.sparkContext, path_glob).sql_literal()
    signature = f"{storage_format}: {schema}"
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description == signature
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    else:
        _drop_if_exists(spark, name)
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING {storage_format}"
            f" LOCATION {location} COMMENT '{signature}'"
        )


def register_partitioned_view(
    spark: SparkSession,
    name: str,
    column_types: Mapping[str, str],
    storage_format: str,
    paths: Sequence[str],
) -> None:
    """Create a view that unions partitioned folders, since Spark discovers only one at a time."""
    typed_nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{c}`" for c, dtype in column_types.items()
    )
    typed_columns = ", ".join(
        f"CAST(`{c}` AS {dtype})" for c, dtype in column_types.items()
    )
    selects = [f"SELECT {typed_nulls} WHERE false"]
    for folder in (Folder(spark.sparkContext, path) for path in paths):
        if any("=" in entry for entry in folder.names()):
            path = folder.full_path().replace("`", "``")
            selects.append(f"SELECT {typed_columns} FROM {storage_format}.`{path}`")
    _drop_if_exists(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {' UNION ALL '.join(selects)}")


def alias(spark: SparkSession, view_name: str, source_name: str) -> None:
    """Create a session-scoped temporary view as an alias for a catalog table or view."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS SELECT * FROM {source_name}"
    )


def _drop_if_exists(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} is a managed table, whose files would go with its name"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
