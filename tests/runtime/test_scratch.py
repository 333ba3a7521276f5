from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ludomart.runtime.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialized,
    new_scratch_path,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3), "numbers") as materialized_df:
        files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )
