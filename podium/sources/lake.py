"""Lake layers: one Parquet dataset per table under ``<root>/<layer>/<table>``."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class MissingTableError(RuntimeError):
    """A requested table does not exist in the layer."""


def layer_path(root: str, layer: str, table: str | None = None) -> str:
    base = root.rstrip("/") + (f"/{layer}" if layer else "")
    return base if table is None else f"{base}/{table}"


def read_layer(
    spark: SparkSession,
    root: str,
    layer: str,
    tables: Iterable[str],
    skip_missing: bool = False,
    suffix: str = "",
) -> dict[str, DataFrame | None]:
    """Load the named tables of one layer.

    A missing or unreadable table raises :class:`MissingTableError` unless
    ``skip_missing`` is set, in which case it maps to ``None`` and is logged.
    ``suffix`` is appended to each table folder name (for example ``.parquet``).
    """
    out: dict[str, DataFrame | None] = {}
    for name in tables:
        path = layer_path(root, layer, name) + suffix
        try:
            out[name] = spark.read.parquet(path)
        except AnalysisException as exc:
            if not skip_missing:
                raise MissingTableError(f"table {name!r} not found in layer {layer!r} at {path}") from exc
            log.warning("table %s missing from layer %s (%s); skipped", name, layer, path)
            out[name] = None
    return out


def write_layer(df: DataFrame, root: str, layer: str, table: str, partition_by: Sequence[str] = ()) -> str:
    """Replace ``<root>/<layer>/<table>`` with ``df`` as Parquet; returns the path."""
    path = layer_path(root, layer, table)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def layer_report(spark: SparkSession, frames: dict[str, DataFrame | None]) -> DataFrame:
    """One row per requested table: name, whether it was found, and its row count (NULL when missing)."""
    parts = []
    for name, df in frames.items():
        if df is None:
            parts.append(
                spark.createDataFrame([(name,)], "table_name string").select(
                    "table_name", F.lit(False).alias("found"), F.lit(None).cast("bigint").alias("row_count")
                )
            )
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("found"), "row_count"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, on any Hadoop file system; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()) if fs.exists(folder) else []


def list_versions(spark: SparkSession, path: str, prefix: str = "version=", complete: bool = True) -> list[int]:
    """Version numbers of ``<path>/<prefix><n>`` folders; those whose write did not end only if not ``complete``."""
    names = [n for n in subfolders(spark, path) if n.startswith(prefix)]
    if complete and names:
        marks = [spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS") for n in names]
        fs = marks[0].getFileSystem(spark._jsc.hadoopConfiguration())
        names = [n for n, mark in zip(names, marks, strict=True) if fs.exists(mark)]
    return sorted(int(n[len(prefix):]) for n in names)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
