"""Tests for atomically updated tables and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from tallyboard.schema import Partition, Table
from tallyboard.sources.scratch import (
    LoopState,
    materialize,
    scratch_block,
    get_shared_folder,
)
from tests.support.compare import collect_sorted_tuples

NOTES = Table(
    "notes", dict(id="int", note="string"), ("id",), Partition("tens", "id DIV 10")
)


@pytest.fixture
def notes(spark):
    return lambda values: spark.sql(f"VALUES {values} AS t (id, note)")


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_block_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_block(spark):
        inner_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert inner_file.exists()
    assert not inner_file.exists() and outer_df.count() == 3


def test_loop_state_retains_only_latest_iteration(spark):
    state = LoopState()
    first_df = state.advance(spark.range(3))
    file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert state.advance(first_df.filter("id > 0")).count() == 2 and not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
