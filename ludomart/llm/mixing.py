"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is Poisson distributed with that mean, which handles both downsampling and upsampling. The random
draw is derived from a hash of the document, so the mixture is deterministic across task retries
and reruns, and no source ever has to fit in a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ludomart.llm.documents import PassthroughColumns, column, row_key, text_or_empty
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.joins import enrich_with_lookup, enrich_with_aggregates
from ludomart.runtime.scratch import materialize

# Above this total number of CDF entries, all but the largest sources use a shuffle join.
MAX_BROADCAST_STEPS = 1_000_000

# Truncate the distribution at this many standard deviations, plus this many copies, from the mean.
# Counts beyond that have a probability below the resolution of the 53-bit uniform draw.
_POISSON_TAIL_WIDTH = 10


def source_sizes(
    docs: DataFrame, source: str = "source", size: Column | None = None
) -> DataFrame:
    """Return the `documents` count and total `size` (text bytes by default) of each `source`.

    Null is treated as its own source, and a null size counts as 0.
    """
    size = coalesce(octet_length(text_or_empty()) if size is None else size, lit(0))
    doc_sizes = docs.select(column(source).alias("source"), size.alias("size"))
    totals = aggregate_by(
        doc_sizes, ["source"], documents=F.count("*"), size=F.sum("size")
    )
    return materialize(totals, "source-sizes")


def repetition_rates(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | Column,
    total: float | None = None,
) -> DataFrame:
    """Add each source's `target_share` of the mixture and its sampling `rate`.

    `weights` is either a mapping by source, with missing sources defaulting to 0, or a column
    expression such as `temperature_weights`. Weights need not sum to 1: they are normalized over
    the sources that are present and have a positive size. `total` is the expected size of the
    mixture and defaults to the input size.
    """
    if not isinstance(weights, Column):
        weights = _lookup_weights(weights)
    if total is not None and not 0 <= total < float("inf"):
        raise ValueError("the total must be a finite size")
    weighted = sizes.withColumn("weight", when(col("size") > 0, weights).otherwise(0.0))
    total_weight, input_size = weighted.agg(F.sum("weight"), F.sum("size")).first()
    share = col("weight") / (total_weight or 1)
    rate = try_divide(
        share * float((input_size or 0) if total is None else total), "size"
    )
    rate_cols = {"target_share": share, "rate": coalesce(rate, lit(0.0))}
    return weighted.withColumns(rate_cols).drop("weight")


def temperature_weights(temperature: float) -> Column:
    """Return weights proportional to size at temperature 1, approaching uniform as it rises."""
    return F.pow("size", 1 / temperature)


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    source: str = "source",
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Resample whole documents at their source's rate and order them by `shuffle_key`.

    The `copy` index and `shuffle_key` columns are included only if `numbered` is true. Sources
    missing from `rates` are dropped. Rows with the same id and text get the same copy count and
    keys. Keys are uniformly distributed, so range partitioning on their high bits produces a global
    order in one shuffle, with no sampling pass.
    """
    added_cols = ("copy", "shuffle_key") if numbered else ()
    passthrough = PassthroughColumns(docs, *added_cols)
    seeded = docs.select(
        struct(column(source).alias("source")).alias("source"),
        xxhash64(lit(seed), row_key()).alias("draw"),
        *passthrough.packed(),
    )
    cdfs = materialize(_poisson_tables(rates), "rates")
    cdf_cols = dict.fromkeys(["fewest", "cdf"])
    (n_entries,) = cdfs.agg(F.sum(F.size("cdf"))).first()
    if (n_entries or 0) <= MAX_BROADCAST_STEPS:
        with_cdf = enrich_with_lookup(seeded, broadcast(cdfs), "source", cdf_cols)
    else:
        with_cdf = enrich_with_aggregates(
            seeded, cdfs, "source", cdf_cols, size="documents"
        )

    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = col("fewest") + F.size(F.filter("cdf", lambda p: p <= uniform))
    copy_index = explode(when(n_copies > 0, sequence(lit(0), n_copies - 1))).alias(
        "copy"
    )
    replicated = with_cdf.select(*passthrough.names, "draw", copy_index)
    keyed = replicated.withColumn("shuffle_key", xxhash64("draw", "copy"))

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + (1 << 31)) * n_partitions, 32
    )
    shuffled = keyed.repartitionById(n_partitions, partition_id.cast("int"))
    ordered = shuffled.sortWithinPartitions("shuffle_key")
    return ordered.select(*passthrough.unpacked(), *added_cols)


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    total: float | None = None,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Resample with `replicate` so each source's expected share of text bytes matches its weight.

    A null `source` is treated as its own source. Empty and null texts have size 0 but are still
    sampled at their source's rate. Sources with no text are dropped, and empty input returns an
    empty result. Input columns pass through unless they share a name with an added column.
    """
    rates = repetition_rates(source_sizes(docs), weights, total)
    return replicate(docs, rates, seed=seed, numbered=numbered)


def _lookup_weights(weights: Mapping[str | None, float]) -> Column:
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    by_source = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(lit(list(by_source)), lit(list(by_source.values())))
    weight = try_element_at(weight_map, col("source")) if by_source else lit(0.0)
    weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(weight)
    return coalesce(weight, lit(0.0))


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson `cdf` array, starting at the minimum copy count `fewest`.

    Probabilities are computed relative to that of `fewest` to avoid underflow at high rates.
    """
    rate, count = col("rate"), col("count")
    half_width = _POISSON_TAIL_WIDTH * (sqrt(rate) + 1)
    min_count = greatest(floor(rate - half_width), lit(0))
    counts = rates.filter(rate > 0).select(
        struct("source").alias("source"),
        "documents",
        "rate",
        explode(sequence(min_count, ceil(rate + half_width))).alias("count"),
    )
    by_source = Window.partitionBy("source")
    cumulative = by_source.orderBy("count")
    log_ratio = when(count > min_count, log(rate / count)).otherwise(0.0)
    pmf = counts.withColumn("mass", exp(F.sum(log_ratio).over(cumulative)))
    cdf = pmf.withColumn(
        "reached", F.sum("mass").over(cumulative) / F.sum("mass").over(by_source)
    )
    return aggregate_by(
        cdf,
        ["source", "documents"],
        fewest=F.min("count"),
        cdf=sort_array(collect_list("reached")),
    )
