"""Series analytics: group each game with its sequels, editions and spin-offs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from ludomart.functions.exact import exact_sum, sum_or_zero
from ludomart.functions.text import plain_words
from ludomart.operators import sieve
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.chains import find_chain_roots
from ludomart.operators.joins import GIANT_ROWS, enrich_with_lookup
from ludomart.operators.ordered import rank_by_value
from ludomart.operators.rows import filter_present, union_all
from ludomart.runtime.scratch import materialize

# Nouns that form an edition suffix with the preceding word, as in "Budget Edition".
EDITION_NOUNS = ("edition", "reissue", "version", "pack", "cut")
# Standalone words that mark an edition or a compilation.
EDITION_WORDS = (
    "deluxe",
    "hd",
    "remake",
    "remastered",
    "anthology",
    "collection",
    "trilogy",
)

# Words that prevent a prefix match: "The Legend of Zelda" is not a spin-off of "The Legend".
CONNECTIVES = ("of", "and", "for", "to", "from")

# Placeholder values that sources use for unnamed games and unknown years.
PLACEHOLDER_STEMS = ("untitled", "untitled project", "untitled game", "tba", "unknown")
PLACEHOLDER_YEARS = (1900, 2099)

_LISTINGS_PER_TASK = 200_000

_UP_TO_COLON = r"[\p{L}\p{N}][^:]*+"
_SEQUEL_NUMBER = (
    r"(?:(?:part|episode|vol) )?(?:[0-9]{1,4}|(?=[ivx])x{0,2}(?:ix|iv|v?i{0,3}))"
)
_MARKER = (
    rf"\S++ (?:{'|'.join(EDITION_NOUNS)})|{'|'.join(EDITION_WORDS)}|{_SEQUEL_NUMBER}"
)
_TRAILING_MARKERS = rf"(?: (?:{_MARKER})(?!\S))++\z"


def stem(title: Column | str) -> Column:
    """Normalize a title and strip its subtitle, sequel number and edition suffixes."""
    without_subtitle = substring_index(regexp_extract(title, _UP_TO_COLON, 0), " - ", 1)
    return regexp_replace(plain_words(without_subtitle), _TRAILING_MARKERS, "")


def with_series(listings: DataFrame) -> DataFrame:
    """Add a `series` column, dropping rows whose title stem is empty or a placeholder.

    The series defaults to the title's stem. A stem that starts with a shorter stem from the same
    `publisher` or `developer` is treated as a spin-off and inherits that stem's series.
    """
    companies = array_compact(array("publisher", "developer"))
    stemmed = listings.withColumns({"stem": stem("title"), "firms": companies})
    stemmed = materialize(stemmed.drop("publisher", "developer"), "stemmed-listings")
    valid = stemmed.filter(~col("stem").isin("", *PLACEHOLDER_STEMS))
    stems = materialize(
        valid.select("stem", explode("firms").alias("firm")).distinct(), "stems"
    )
    roots = (
        find_chain_roots(_parent_stems(stems))
        .select("node", "root")
        .toDF("stem", "series")
    )
    spin_offs, unmatched = sieve.split(valid, roots, ["stem"])
    enriched = enrich_with_lookup(spin_offs, roots, "stem", {"series": col("stem")})
    return enriched.union(unmatched.withColumn("series", col("stem"))).drop(
        "stem", "firms"
    )


def rank_series(flat: DataFrame) -> DataFrame:
    """Rank series by sales, with their counts, year range and top title, platform and decade."""
    has_year = ~col("year_id").isin(*PLACEHOLDER_YEARS)
    cleaned = flat.withColumns(
        {name: when(has_year, flat[name]) for name in ("year_id", "decade")}
    )
    listings = with_series(filter_present(cleaned, ["title"]))
    listings = listings.withColumn("series_id", xxhash64("series"))
    hot_key = when(col("count") > GIANT_ROWS, col("series_id")).alias("series_id")
    sizes = aggregate_by(
        listings.groupBy("series_id").count(), [hot_key], size=F.sum("count")
    )
    sizes = materialize(sizes, "series-sizes")
    num_hot_keys, num_rows = sizes.agg(
        count("series_id"), zeroifnull(F.sum("size"))
    ).first()

    # Aggregate each non-skewed series in one task after a single shuffle. This moves far less
    # data than the partial aggregates needed to keep a skewed series distributed across tasks.
    subsets = []
    if num_hot_keys:
        skewed_listings, listings = sieve.split(listings, sizes, ["series_id"])
        subsets.append(skewed_listings)
    num_partitions = max(
        num_rows // _LISTINGS_PER_TASK + 1,
        flat.sparkSession.sparkContext.defaultParallelism,
    )
    subsets.append(listings.repartition(num_partitions, "series"))
    series = materialize(union_all(map(_summarize_series, subsets)), "series")
    ranked = rank_by_value(series, [], "sales")
    return ranked.select("rank", *series.columns).orderBy("rank", "series")


def _summarize_series(listings: DataFrame) -> DataFrame:
    facets = {"title": "titles", "platform_code": "platforms", "decade": "decades"}
    structs = [
        struct(lit(name).alias("facet"), col(name).alias("member")) for name in facets
    ]
    subtotals = aggregate_by(
        listings.select("series", "year_id", "total_sales", inline(array(*structs))),
        ["series", "facet", "member"],
        listings=count("*"),
        sales=exact_sum("total_sales"),
        first_year=F.min("year_id"),
        last_year=F.max("year_id"),
    )

    def when_facet(facet: str, value: Column) -> Column:
        return when(col("facet") == facet, value)

    sort_key = when(isnotnull("sales"), struct(-col("sales"), "member"))
    return aggregate_by(
        filter_present(subtotals, ["member"]),
        ["series"],
        **{
            count_name: count_if(col("facet") == facet)
            for facet, count_name in facets.items()
        },
        listings=F.sum(when_facet("title", col("listings"))),
        first_year=F.min("first_year"),
        last_year=F.max("last_year"),
        sales=sum_or_zero(when_facet("title", col("sales"))),
        **{
            f"best_{facet}": F.min(when_facet(facet, sort_key))["member"]
            for facet in facets
        },
    )


def _parent_stems(stems: DataFrame) -> DataFrame:
    """Map each spin-off's `stem` to its shortest prefix that is a stem from the same company."""
    exploded_words = posexplode(split("stem", " ")).alias("words", "next")
    prefix = expr("substring_index(stem, ' ', words)")
    prefixes = (
        stems.select("*", exploded_words)
        .filter((col("words") > 0) & ~col("next").isin(*CONNECTIVES))
        .select("stem", xxhash64(prefix, "firm").alias("parent_id"))
    )
    # Force a sort-merge join: the planner cannot size the prefixes and must not broadcast them.
    parents = stems.select(xxhash64("stem", "firm"), "stem").toDF("parent_id", "parent")
    spin_offs = prefixes.join(parents.hint("shuffle_merge"), "parent_id")
    return materialize(
        aggregate_by(spin_offs, ["stem"], parent=F.min("parent")), "parents"
    )
