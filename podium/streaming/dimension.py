"""The athlete dimension held for a stream run, as per-athlete partials.

The snapshot is loaded once, reduced to one row per (athlete_id, sex) with
row count, sums and extremes of both measures, persisted, and measured in the
same action that materialises it. Micro-batches join their records to it; the
join is broadcast only when the measured size is under the limit, otherwise
Spark shuffles both sides. A refresh releases the old snapshot before loading
the new one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.stats import dimension_partials

log = logging.getLogger(__name__)

# Largest measured snapshot that is broadcast to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Bytes charged per non-string field and per row when measuring a snapshot;
# generous next to Spark's 8-byte slots and row header, so the measure bounds
# the in-memory size from above.
FIELD_BYTES = 8
ROW_OVERHEAD_BYTES = 24


def measured_bytes(df: DataFrame) -> tuple[int, int]:
    """(rows, upper bound of bytes) of ``df``, from one aggregate over its rows."""
    fixed = 0
    text = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            text.append(F.coalesce(F.sum(F.octet_length(F.col(f.name))), F.lit(0)))
        fixed += FIELD_BYTES
    aggs = [F.count(F.lit(1)).alias("rows")]
    total_text = F.lit(0)
    for t in text:
        total_text = total_text + t
    aggs.append(total_text.alias("text"))
    row = df.agg(*aggs).first()
    rows = int(row["rows"])
    return rows, rows * (fixed + ROW_OVERHEAD_BYTES) + int(row["text"])


class DimensionSnapshot:
    """A persisted, measured copy of the prepared dimension's partials.

    ``loader`` returns the prepared dimension (athlete rows with numeric
    measures); it is called on first use and on every :meth:`refresh`.
    """

    def __init__(
        self,
        loader: Callable[[], DataFrame],
        broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
        partials: Callable[[DataFrame], DataFrame] = dimension_partials,
    ) -> None:
        self._loader = loader
        self._partials = partials
        self._limit = broadcast_max_bytes
        self._df: DataFrame | None = None
        self.version = 0
        self.rows = 0
        self.size_bytes = 0

    def refresh(self) -> DataFrame:
        """Release the current snapshot, then load, persist and measure a new one."""
        self.release()
        df = self._partials(self._loader()).persist(StorageLevel.MEMORY_AND_DISK)
        self.rows, self.size_bytes = measured_bytes(df)
        self._df = df
        self.version += 1
        log.info("dimension snapshot %d: %d rows, about %d bytes", self.version, self.rows, self.size_bytes)
        return df

    def frame(self) -> DataFrame:
        """The snapshot, hinted for broadcast when its measured size allows."""
        df = self._df if self._df is not None else self.refresh()
        return F.broadcast(df) if self.size_bytes <= self._limit else df

    @property
    def broadcast(self) -> bool:
        return self._df is not None and self.size_bytes <= self._limit

    def release(self) -> None:
        if self._df is not None:
            self._df.unpersist()
            self._df = None
