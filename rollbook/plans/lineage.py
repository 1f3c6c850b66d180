"""Checkpoints and scratch tables for intermediate results that must survive executor failure."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    In local mode it defaults to a temporary directory that is deleted when the process exits.
    On a cluster that directory would exist on only one machine, so the setting is required.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rollbook-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so all downstream reads see the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `checkpoint` that writes temporary Parquet tables, deleted when the context exits.

    Spark knows the actual size of a written table, whereas a checkpoint inherits its plan's size
    estimate. In an iterative self-join, that estimate would be squared on every iteration.
    """
    with temporary_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


@contextmanager
def rolling_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like `scratch_tables`, but delete each table once the next one has been written."""
    with ExitStack() as current_stack:

        def materialize(df: DataFrame) -> DataFrame:
            with ExitStack() as new_stack:
                materialized = new_stack.enter_context(scratch_tables(spark))(df)
                current_stack.close()
                current_stack.push(new_stack.pop_all())
            return materialized

        yield materialize


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in the context finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def iterate_with_checkpoints(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    num_iterations: int,
    pin_every: int = 5,
) -> DataFrame:
    """Apply `step` repeatedly, checkpointing every `pin_every` iterations and at the end to truncate lineage."""
    for iteration in range(1, num_iterations + 1):
        state = step(state)
        if iteration % pin_every == 0 and iteration < num_iterations:
            state = checkpoint(state)
    return checkpoint(state)
