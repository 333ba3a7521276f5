"""Small test corpora. All text in them is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "aa": "ka ko ku ta to tu ma mo".split(),
    "bb": "el en ir is ël öl ri si".split(),
    "cc": "жа ны ду вы ло чи ре зо".split(),
}

# Names that collide with operators' internal and output columns, plus some that need quoting.
CLASHING_NAMES = (
    *"key row count word words Score predicted ids id position digest node shard slot".split(),
    *"copy weight tie draw size rate carried_0 lang_pred first kept toxic places rare".split(),
    "a.b",
    "back`tick",
)


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random words from the syllables of a synthetic language."""
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def make_edge_case_rows() -> list[tuple]:
    """Build typical documents plus nulls, blanks, duplicate texts, rows and IDs, and a long text."""
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(1, 60), lang),
            lang,
            f"s{min(doc_id % 7, 3)}",
        )
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    duplicate_text = rows[4][1]
    return [
        *rows,
        *[rows[7]] * 2,
        *[(100 + offset, duplicate_text, "bb", "s0") for offset in range(40)],
        (200, duplicate_text.replace(" ", " \t\r\n"), "bb", "s1"),
        (201, duplicate_text.upper(), "bb", "s1"),
        (8, "another text under a taken id", None, "s2"),
        (None, "no id at all", "aa", None),
        (None, duplicate_text, "bb", None),
        *[(None, None, None, None)] * 2,
        (-1, None, "aa", "s1"),
        (202, "", "aa", "s1"),
        (203, " \x0b\x0c\n", None, "s1"),
        (204, "12 + 34 = 46 ...", "aa", "s1"),
        (205, "ÀB c\x1fd\x00e İ ΣΑΣ 👩‍👩‍👧 漢字 é", "cc", "s2"),
        (2**62, generate_text(rng, 70_000), "aa", "s3"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions from (doc_id, text, lang, source) tuples.

    Omitted trailing fields are null.
    """
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    docs_df = spark.createDataFrame(table).coalesce(3)
    return docs_df.withColumn("n_chars", F.length("text").cast("bigint"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add the `CLASHING_NAMES` columns, each holding its own name, and a map column."""
    literal_columns = [lit(name).alias(name) for name in CLASHING_NAMES]
    return df.select("*", *literal_columns, create_map(lit(1), lit(2)).alias("map"))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def min_id_per_component(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the smallest non-null ID in each row's connected component.

    Edges are pairs of row indices.
    """
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
