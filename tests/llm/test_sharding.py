import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import octet_length

from ludomart.llm import sharding
from tests.llm.corpora import documents
from tests.support import assert_rows_equal, to_row_tuples

DIMENSIONS = ["lang", "source", "n_chars"]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_form_balanced_contiguous_shards_in_hilbert_order(
    odd_docs, odd_rows
):
    sharded = sharding.assign_hilbert_shards(odd_docs, DIMENSIONS, 7).toArrow()
    assert_rows_equal(
        to_row_tuples(sharded, ["doc_id", "text", "lang", "source"]), odd_rows
    )
    assert set(to_row_tuples(sharded, ["weight", "a.b"])) == {("weight", "a.b")}

    assignments = sorted(to_row_tuples(sharded, ["shard", "slot", "curve_index"]))
    sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (s, n) for s in range(7) for n in range(sizes[s])
    ]
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)

    repartitioned = sharding.assign_hilbert_shards(
        odd_docs.repartition(5, "text"), DIMENSIONS, 7
    )
    assignment_cols = ["doc_id", "shard", "slot"]
    assert_rows_equal(
        to_row_tuples(repartitioned, assignment_cols),
        to_row_tuples(sharded, assignment_cols),
    )


def test_weighted_shards_are_balanced_to_within_one_row(spark):
    rng = random.Random(0)
    docs = documents(
        spark, [(n, "x" * rng.randrange(100) or None) for n in range(2000)]
    )
    sharded = sharding.assign_hilbert_shards(
        docs, ["n_chars"], 8, weight=octet_length("text")
    )
    sizes = [size for _, size in to_row_tuples(sharded.groupBy("shard").sum("n_chars"))]
    assert len(sizes) == 8 and np.abs(sizes - np.mean(sizes)).max() <= 100


@pytest.mark.usefixtures("as_if_large")
def test_long_texts_with_same_hilbert_index_do_not_skew_sort_tasks(spark):
    docs = documents(
        spark, [(n, "x" * (10 if n % 20 else 20_000)) for n in range(4000)]
    )
    sharded = sharding.assign_hilbert_shards(docs, ["n_chars"], 4)
    task_bytes = [pq.read_table(path).nbytes for path in sharded.inputFiles()]
    assert len(task_bytes) == 8 and max(task_bytes) < 1.2 * np.mean(task_bytes)
    assert_rows_equal(
        sharded.groupBy("shard").count(), [(shard, 1000) for shard in range(4)]
    )


def test_handles_fewer_rows_than_shards_and_all_null_dimension(spark):
    sharded = sharding.assign_hilbert_shards(
        documents(spark, [(1, "a"), (2, "b")]), ["lang"], 16
    )
    assert_rows_equal(
        sharded.select("doc_id", "shard", "slot"), [(1, 4, 0), (2, 12, 0)]
    )


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    rng = np.random.default_rng(0)
    shard_dir = str(tmp_path / "shards")
    values = {"x": rng.exponential(size=4096), "y": rng.integers(0, 1000, 4096)}
    table = pa.table({"doc_id": np.arange(4096), "text": [""] * 4096, **values})
    docs = spark.createDataFrame(table)
    sharding.write_shards(
        sharding.assign_hilbert_shards(docs, ["x", "y"], 64), ["x", "y"], shard_dir
    )

    ranges = {"x": (0.0, 0.1), "y": (520, 600)}
    for name in ranges:
        assert (
            len(
                sharding.find_overlapping_shards(spark, shard_dir, {name: ranges[name]})
            )
            <= 20
        )
    assert len(sharding.find_overlapping_shards(spark, shard_dir, ranges)) <= 4
    actual = sharding.read_shards(spark, shard_dir, ranges).select(docs.columns)
    assert_rows_equal(actual, docs.filter("x <= 0.1 AND y BETWEEN 520 AND 600"))
