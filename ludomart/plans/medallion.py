"""Medallion pipeline orchestration: bronze, silver, gold, then answers to the standard questions.

Each layer reads only the previous layer's stored tables. On publish, it records itself in the
`built_to` metadata as the last up-to-date layer, which is the only state needed to resume a run.
"""

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from ludomart.analytics.questions import STANDARD_QUESTIONS
from ludomart.plans import bronze, gold, silver
from ludomart.schema import BRONZE_SALES, FACT_SALES, PLATFORM_LOOKUP, SILVER_SALES
from ludomart.sources import sql_names
from ludomart.sources.lookups import Lookups
from ludomart.sources.warehouse import Warehouse, unqualified_name

LAYERS = ("bronze", "silver", "gold", "answer")
TABLES = (BRONZE_SALES, PLATFORM_LOOKUP, SILVER_SALES, *gold.TABLES)
ANSWERS = {f"answer.{question.__name__}": question for question in STANDARD_QUESTIONS}


def run(
    warehouse: Warehouse,
    extract: bronze.Extract,
    lineage: bronze.Lineage,
    lookups: Lookups,
    layers: Collection[str] = LAYERS,
    wide_ids: bool = False,
    loader: Callable[
        [Warehouse, bronze.Extract, bronze.Lineage], object
    ] = bronze.build,
) -> None:
    """Build `layers` in order from an extract such as a landing folder, overwriting their tables.

    To resume an interrupted run, pass `find_stale_layers(warehouse)` as `layers`. See `intake`
    for alternative bronze loaders.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"the layers are {LAYERS}, not {sorted(unknown_layers)}")
    if "bronze" in layers and warehouse.note("built_to"):
        warehouse.publish(built_to=None)
    builders = {
        "bronze": partial(loader, warehouse, extract, lineage),
        "silver": partial(silver.build, warehouse, lookups),
        "gold": partial(gold.build, warehouse, wide_ids),
        "answer": partial(store_answers, warehouse),
    }
    for layer in sorted(layers, key=LAYERS.index):
        if stale_upstream := find_stale_layers(warehouse, up_to=layer)[:-1]:
            raise RuntimeError(f"before {layer}, build {' and '.join(stale_upstream)}")
        builders[layer]()
    if "gold" in layers and "answer" not in layers:
        gold.publish_view(warehouse)


def find_stale_layers(warehouse: Warehouse, up_to: str = LAYERS[-1]) -> tuple[str, ...]:
    """Return the layers that are missing or older than their upstream layer."""
    built_to = warehouse.note("built_to")
    num_completed = LAYERS.index(built_to) + 1 if built_to else 0
    return LAYERS[num_completed : LAYERS.index(up_to) + 1]


def store_answers(warehouse: Warehouse) -> None:
    """Publish the flat view, then run the query for each standard question and store its result."""
    gold.publish_view(warehouse)
    answers = {
        table: question(
            gold.flat_view(warehouse, ["total_sales", *STANDARD_QUESTIONS[question]])
        )
        for table, question in ANSWERS.items()
    }
    warehouse.publish(*warehouse.stage_all(answers).values(), built_to="answer")


def rebuild_from_bronze(
    source: Warehouse,
    target: Warehouse,
    lookups: Lookups,
    as_of: datetime | None = None,
) -> None:
    """Build silver and the star schema in `target` using only the bronze tables of `source`.

    If `as_of` is given, only updates received by that time are included.
    """
    bronze_df = silver.union_bronze_updates(source, source.read(BRONZE_SALES), as_of)
    silver_df = silver.to_silver_rows(bronze_df, lookups, in_place=True)
    target.overwrite(SILVER_SALES, silver_df, built_to="silver")
    gold.build(target)


def publish_views(warehouse: Warehouse) -> None:
    """Register the flat view and every table for SQL in this session, under unqualified names."""
    versions = warehouse.versions()
    warehouse.register(versions)
    for table in versions:
        sql_names.alias(
            warehouse.spark, unqualified_name(table), warehouse.sql_name(table)
        )
    if FACT_SALES in versions:
        gold.publish_view(warehouse)
