"""Exchange of many small items by hash bucket, packed into a few binary values.

A row for each item would cost more than the item. Tasks gather items, cut them by bucket and send one row for each bucket,
with one binary value for each field.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

#: Items that a task gathers before it sends them.
GATHERED = 1 << 21


def pack(buckets: np.ndarray, fields: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row ``bucket, field, ...`` for each bucket in use; items keep their order within a bucket."""
    order = np.argsort(buckets, kind="stable")
    used, starts = np.unique(buckets[order], return_index=True)
    cuts = np.append(starts, len(order))
    columns = [pa.array(used.astype(np.int32))]
    for values in fields.values():
        values = np.ascontiguousarray(values[order])
        offsets = pa.array(cuts * values.itemsize, pa.int32()) if len(cuts) > 1 else pa.array([0], pa.int32())
        columns.append(pa.BinaryArray.from_buffers(pa.binary(), len(used), [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]))
    return pa.RecordBatch.from_arrays(columns, ["bucket", *fields])


def unpack(table: pa.Table, field: str, kind: str) -> np.ndarray:
    """All items of a field over the rows of a table."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in table.column(field) if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def schema(fields: Sequence[str]) -> str:
    return "bucket int, " + ", ".join(f"{f} binary" for f in fields)
