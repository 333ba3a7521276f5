"""Command-line interface to build, maintain and query a warehouse, and run individual jobs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ludomart.jobs import all_jobs
from ludomart.operators.rows import union_all
from ludomart.plans import audit, bronze, corrections, intake, medallion, merge, survey
from ludomart.runtime.session import build_session
from ludomart.schema import FACT_SALES, LINEAGE_COLUMNS
from ludomart.sources import feed, landing
from ludomart.sources.catalogue import UPDATE_SCHEMA, Catalogue
from ludomart.sources.lookups import Lookups
from ludomart.sources.warehouse import DEFAULT_BUCKETS, Warehouse
from ludomart.streaming.feed_quality import monitor_feed
from ludomart.streaming.layers import append_to_bronze, upsert_into_silver
from ludomart.streaming.leaders import track_decade_leaders

_INGEST_MODES = {
    "by-position": bronze.build,
    "by-name": intake.load_by_header,
    "verified": intake.load_verified,
    "new": intake.load_new_files,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run(options: argparse.Namespace) -> None:
    """Load CSV files and build the silver, gold and answer tables from them."""
    if options.intake == "verified" and not options.catalogue:
        raise SystemExit("a verified intake needs the checksums in a --catalogue")
    spark = build_session()
    partition_by = {FACT_SALES: ["year_id"]} if options.partition_by_year else None
    bucket_by = merge.BUCKET_COLUMNS if options.buckets else None
    storage_args = (
        options.format,
        partition_by,
        bucket_by,
        options.buckets or DEFAULT_BUCKETS,
    )
    warehouse = Warehouse(spark, options.warehouse, *storage_args, name=options.name)
    landing_path = options.landing
    lineage = _get_lineage(spark, options)
    lookups = _load_lookups(spark, options)
    layers = (
        medallion.find_stale_layers(warehouse) if options.resume else options.layers
    )
    if options.intake == "new" and {"bronze", "gold"} <= set(layers):
        merge.merge_new_files(warehouse, landing_path, lineage, lookups)
        layers = set(layers) & set(medallion.find_stale_layers(warehouse))
    load_bronze = _INGEST_MODES[options.intake]
    medallion.run(
        warehouse, landing_path, lineage, lookups, layers, options.wide_ids, load_bronze
    )
    print(*sorted(warehouse.versions()), sep="\n")


def _merge(options: argparse.Namespace) -> None:
    """Append updates to bronze, merge them into silver and gold, and refresh the answer tables."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(options.updates)
    merge.require_current_star(warehouse)
    bronze.append_updates(warehouse, updates)
    merge.merge_into_gold(warehouse, updates, _load_lookups(spark, options))
    medallion.store_answers(warehouse)


def _withdraw(options: argparse.Namespace) -> None:
    """Delete the given files' records from every layer and refresh the answer tables."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    files = spark.createDataFrame(
        [(file_id,) for file_id in options.file_ids], "file_id bigint"
    )
    corrections.withdraw_files(warehouse, files, _load_lookups(spark, options))
    medallion.store_answers(warehouse)


def _restate(options: argparse.Namespace) -> None:
    """Apply corrected platform and alias lookups to the warehouse and refresh the answer tables."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    corrections.restate_lookups(warehouse, _load_lookups(spark, options))
    medallion.store_answers(warehouse)


def _survey(options: argparse.Namespace) -> None:
    """Profile the headers, record counts and defects of a CSV file or folder."""
    spark = build_session()
    warehouse = Warehouse(spark, options.location)
    source_files = spark.createDataFrame([], "file_id bigint, checksum_sha256 string")
    if options.catalogue:
        source_files = Catalogue(spark, options.catalogue).source_files
    survey.store_reports(warehouse, options.landing, source_files)
    _write_or_show(survey.summarize_by_header(warehouse), options)


def _audit(options: argparse.Namespace) -> None:
    """Audit and preview the stored layers. Exit with an error if any check fails."""
    warehouse = Warehouse(build_session(), options.warehouse)
    findings = audit.audit(warehouse).collect()
    for row in [*audit.preview_tables(warehouse).collect(), *findings]:
        print(*[value for value in row if value is not None])
    if failed := [row.measure for row in findings if row.passed is False]:
        raise SystemExit(f"failed: {', '.join(sorted(failed))}")


def _watch(options: argparse.Namespace) -> None:
    """Stream into a table from a landing folder (bronze) or an update feed (other tables)."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    trigger_interval = options.every
    if options.table == "bronze":
        records = landing.read_csv_stream(spark, options.folder)
        query = append_to_bronze(
            records, warehouse, _get_lineage(spark, options), trigger_interval
        )
    else:
        updates = feed.read_update_stream(spark, options.folder)
        lookups = _load_lookups(spark, options)
        if options.table == "silver":
            query = upsert_into_silver(updates, warehouse, lookups, trigger_interval)
        else:
            start_query = (
                track_decade_leaders if options.table == "leaders" else monitor_feed
            )
            query = start_query(updates, warehouse, lookups.platforms, trigger_interval)
    query.awaitTermination()


def _sql(options: argparse.Namespace) -> None:
    """Run SQL against a warehouse's tables and its sales_flat view."""
    spark = build_session()
    medallion.publish_views(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options)


def _tables(options: argparse.Namespace) -> None:
    """Show the format, file count, size and row count of every table in a warehouse."""
    warehouse = Warehouse(build_session(), options.warehouse)
    if not (tables := sorted(warehouse.versions())):
        raise SystemExit(f"there are no tables in {options.warehouse}")
    union_all(map(warehouse.detail, tables)).show(len(tables), truncate=False)


def _compact(options: argparse.Namespace) -> None:
    """Compact a table fragmented by repeated appends or merges."""
    Warehouse(build_session(), options.warehouse).compact(options.table)


def _unused(options: argparse.Namespace) -> None:
    """List orphaned folders that are no longer referenced by any table."""
    for folder in Warehouse(build_session(), options.warehouse).unused_folders():
        print(folder)


def _job(options: argparse.Namespace) -> None:
    """Run a single job on a catalogue. Analytics jobs also accept a warehouse."""
    job = all_jobs()[options.name]
    if options.location and "location" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.name} stores no tables, so it takes no --location")
    job_kwargs = {"location": options.location} if options.location else {}
    _write_or_show(job(build_session(), options.folder, **job_kwargs), options)


def _jobs(options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in all_jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _get_lineage(spark: SparkSession, options: argparse.Namespace) -> bronze.Lineage:
    if options.catalogue:
        return Catalogue(spark, options.catalogue).source_files
    return {name: getattr(options, name) for name in LINEAGE_COLUMNS}


def _load_lookups(spark: SparkSession, options: argparse.Namespace) -> Lookups:
    if options.catalogue:
        return Catalogue(spark, options.catalogue).lookups
    return Lookups.standard(spark)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    catalogue_args = argparse.ArgumentParser(add_help=False)
    catalogue_args.add_argument(
        "--catalogue",
        help="folder with the file register, platform map and aliases; else built-in lists apply",
    )
    lineage_args = argparse.ArgumentParser(add_help=False)
    lineage_group = lineage_args.add_argument_group(
        "lineage of all files, if there is no catalogue"
    )
    for name in LINEAGE_COLUMNS:
        lineage_group.add_argument(f"--{name.replace('_', '-')}", metavar="TEXT")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="ludomart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, *parents):
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run, catalogue_args, lineage_args)
    run_parser.add_argument("landing", help="folder of CSV files, or a single file")
    run_parser.add_argument("warehouse")
    run_parser.add_argument(
        "--intake",
        choices=_INGEST_MODES,
        default="by-position",
        help="how to load bronze",
    )
    layer_group = run_parser.add_mutually_exclusive_group()
    layer_group.add_argument(
        "--layers", nargs="+", choices=medallion.LAYERS, default=medallion.LAYERS
    )
    layer_group.add_argument(
        "--resume", action="store_true", help="build only the unfinished layers"
    )
    run_parser.add_argument("--format", choices=["parquet", "orc"], default="parquet")
    run_parser.add_argument("--wide-ids", action="store_true", help="use 128-bit ids")
    run_parser.add_argument(
        "--partition-by-year", action="store_true", help="partition the fact table"
    )
    run_parser.add_argument(
        "--buckets", type=int, help="divide the large tables, for cheap merges"
    )
    run_parser.add_argument(
        "--name", help="keep the tables in Spark's catalog as NAME_layer.table"
    )

    survey_parser = add_command("survey", _survey, catalogue_args, output_args)
    survey_parser.add_argument("landing")
    survey_parser.add_argument(
        "--location", help="warehouse in which to keep the detailed reports"
    )

    withdraw_parser = add_command("withdraw", _withdraw, catalogue_args)
    withdraw_parser.add_argument("warehouse")
    withdraw_parser.add_argument("file_ids", nargs="+", type=int)

    add_command("restate", _restate, catalogue_args).add_argument("warehouse")
    add_command("audit", _audit).add_argument("warehouse")

    merge_parser = add_command("merge", _merge, catalogue_args)
    merge_parser.add_argument("updates", help="Parquet file or folder of updates")
    merge_parser.add_argument("warehouse")

    watch_parser = add_command("watch", _watch, catalogue_args, lineage_args)
    watch_parser.add_argument(
        "table", choices=["bronze", "silver", "leaders", "quality"]
    )
    watch_parser.add_argument("folder")
    watch_parser.add_argument("warehouse")
    watch_parser.add_argument(
        "--every", help='such as "1 minute"; without it, stop once caught up'
    )

    sql_parser = add_command("sql", _sql, output_args)
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")

    add_command("tables", _tables).add_argument("warehouse")
    add_command("unused", _unused).add_argument("warehouse")

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("warehouse")
    compact_parser.add_argument("table", help="such as bronze.bronze_sales")

    job_parser = add_command("job", _job, output_args)
    job_parser.add_argument("name", choices=all_jobs(), metavar="name")
    job_parser.add_argument("folder")
    job_parser.add_argument(
        "--location", help="warehouse in which to keep the tables that the job stores"
    )

    add_command("jobs", _jobs)
    return parser
