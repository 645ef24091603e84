"""Work folders under ``spark.checkpoint.dir``, the storage that all executors share."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from millrace.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="millrace-")
    files.remove_on_exit(spark, checkpoint_dir)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/millrace/{name}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the stable path ``<output_dir>/<name>``, or a new temporary path if ``output_dir`` isn't set."""
    return (
        f"{output_dir.rstrip('/')}/{name}"
        if output_dir
        else generate_temp_path(spark, name)
    )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table, which is kept until it is released or the application exits.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics: a join broadcasts the table only if it is small, and can otherwise split skewed keys.
    """
    path = generate_temp_path(rows.sparkSession, "work")
    materialized_df = save_table(rows, path)
    files.remove_on_exit(rows.sparkSession, path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the named aggregate ``metrics``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the temporary tables backing DataFrames returned by ``materialize``. They must not be read again."""
    for df in dfs:
        files.remove(df.sparkSession, _materialized_paths.pop(df))
