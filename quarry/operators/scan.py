"""User code over the rows of each key in order, read batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def scan_groups(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                scan: Callable[[tuple[pa.Scalar, ...], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Calls ``scan(key, batches)`` once per key; what it yields are the rows of the result.

    ``batches`` brings the key's rows in the order of the columns ``order``. The function carries
    what it needs from one batch to the next in its own variables, so no group is held in memory,
    however large. A key is still the work of one task: drop or sum up what the scan doesn't need
    before, and prefer windows or as-of lookups where they can say the same.
    """
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).groupBy(*keys).applyInArrow(scan, schema)
