"""Session helpers: building a session and locating shared output folders.

Library code never invents a machine-local folder. Written tables go under
the session's ``spark.sql.warehouse.dir`` and lineage cuts go to the
session's checkpoint directory; both are read from the running session.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugekit.sources.files import file_system

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# The folder that ``materialize`` made for the rows of each frame it returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app: str = "gaugekit",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the operators expect.

    The time zone is pinned to UTC because dates are taken from local
    timestamp text and must never shift.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The shared folder that written tables live under."""
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the cluster names, if any."""
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run's outputs of job ``name``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(warehouse_dir(spark), "gaugekit", name, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def materialize(df: DataFrame, vectors: Mapping[str, int] | None = None, by: str | None = None) -> DataFrame:
    """Compute ``df`` once and keep it for reuse by later actions.

    With a checkpoint directory the rows are written there as a compressed table
    and read back, so a lost executor never forces a recomputation from the raw
    tables; without one they are persisted (memory, spilling to disk) and
    recomputed from lineage if lost.

    ``vectors`` names array columns whose arrays all have the given length. Each of
    their positions is written as a column of its own, which compresses far better
    than whole arrays: most model inputs repeat from row to row. Actions that filter
    on the column ``by`` read only the rows with that value.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{folder}/rows-{uuid.uuid4().hex}"
    named = {name: _positions(length) for name, length in (vectors or {}).items()}
    packed = vectors_to_columns(df, named)
    packed.write.option("compression", "zstd").partitionBy(*([by] if by else [])).parquet(path)
    kept = spark.read.schema(packed.schema).parquet(path).select(*packed.columns)
    back = columns_to_vectors(kept, df.schema, named)
    _folders[back] = path
    return back


def release(kept: DataFrame, parts: Sequence[str] | None = None) -> None:
    """Give up the room of rows that ``materialize`` kept, once nothing reads them any more.

    ``parts`` names some of their partition folders, such as ``year=2020``; the others stay.
    """
    folder = _folders.get(kept)
    if folder is None:
        if parts is None:
            kept.unpersist()
        return
    for path in [folder] if parts is None else [f"{folder}/{part}" for part in parts]:
        fs, target = file_system(kept.sparkSession, path)
        fs.delete(target, True)


def _positions(length: int) -> list[str]:
    return [f"p{i}" for i in range(length)]


def vectors_to_columns(df: DataFrame, vectors: Mapping[str, Sequence[str]]) -> DataFrame:
    """``df`` with each array of ``vectors`` as a struct, its positions named; Parquet stores those column by column."""
    def parts(name: str) -> Column:
        return F.struct(*[F.get(name, F.lit(i)).alias(part) for i, part in enumerate(vectors[name])]).alias(name)

    return df.select(*[parts(c) if c in vectors else F.col(c) for c in df.columns]) if vectors else df


def columns_to_vectors(df: DataFrame, schema: StructType, vectors: Mapping[str, Sequence[str]]) -> DataFrame:
    """The arrays again, as ``schema`` has them, from what ``vectors_to_columns`` gave."""
    def whole(name: str) -> Column:
        return F.array(*[F.col(name)[part] for part in vectors[name]]).alias(name, metadata=schema[name].metadata)

    return df.select(*[whole(c) if c in vectors else F.col(c) for c in df.columns]) if vectors else df
