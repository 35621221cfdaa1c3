"""Running (prefix) aggregates per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key in
one task, so a sensor or word holding a third of the rows becomes a single
straggler task. ``running_aggregates`` computes the same values as a
two-level parallel prefix scan:

1. The order is cut into ``n`` ranges at approximate quantiles (of the
   first order column with ``approxQuantile`` and ``Bucketizer``, or of the
   leading order columns as tuples, from a bounded sample, with a balanced
   tree of comparisons); only the ``n - 1`` boundaries are kept on the
   driver. A block is a (key, range) pair, so a hot key is spread over up to
   ``n`` blocks of bounded size. The assignment is a pure function of the
   row, so every branch of the plan and every retried task sees the same
   blocks.
2. Each block runs its local window in its own task.
3. A per-block summary (one row per block) is scanned across the key's
   blocks to give each block its carry-in.
4. The carry is joined back on (key, block) and combined with the local value.

Apart from the split points, all steps are built-in DataFrame operators, so
they stay inside whole-stage code generation. The big side is shuffled once,
on (key, block), for the local window; the join reuses that partitioning, so
only the small carry side moves again.

Keys must not be null. ``order`` must be unique within a key, so that "the
rows up to and including this one" is well defined.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = ("count", "sum", "max", "min", "first", "previous", "latest", "total")

# Rows of a range of the order: more rows make more ranges, not larger ones.
BLOCK_ROWS = 1 << 20


@dataclass(frozen=True)
class Running:
    """One running value to compute.

    kind:
      - ``count``: rows so far; ``sum``/``max``/``min``: of ``column`` so far
        (``inclusive=False`` excludes the current row);
      - ``first``: ``column`` of the key's first row in order (null allowed);
      - ``previous``: ``column`` of the row just before this one (null for the
        key's first row);
      - ``latest``: the last value of ``column`` so far that is not null;
      - ``total``: the sum of ``column`` over all rows of the key, the same on each.
    """

    name: str
    kind: str
    column: str | Column | None = None
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running kind {self.kind!r}; expected one of {_KINDS}")
        if self.kind != "count" and self.column is None:
            raise ValueError(f"running {self.kind} needs a column")
        if not self.inclusive and self.kind not in ("count", "sum", "max", "min"):
            raise ValueError(f"running {self.kind} is always inclusive")

    def value(self) -> Column:
        c = self.column
        return F.col(c) if isinstance(c, str) else c


def _default_blocks(source: DataFrame) -> int:
    """At least one range of the order per core, and as many as keep a range at BLOCK_ROWS rows or so."""
    return max(source.sparkSession.sparkContext.defaultParallelism, -(-source.count() // BLOCK_ROWS))


def _order_value(df: DataFrame, column: str) -> Column:
    """A double that never decreases along ``column`` (numbers, timestamps and dates)."""
    dtype = df.schema[column].dataType.typeName()
    c = F.col(column)
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if dtype == "date":
        return F.unix_date(c).cast("double")
    return c.cast("double")


SAMPLE_ROWS_PER_BLOCK = 64
# Order column types that map to a double without losing their order.
_NUMERIC_ORDER_TYPES = {
    "byte", "short", "integer", "long", "float", "double", "decimal", "timestamp", "timestamp_ntz", "date"
}


def _with_blocks(df: DataFrame, order: Sequence[str], n: int, name: str, split_source: DataFrame | None) -> DataFrame:
    """Add ``name``: the index of the range of the order holding each row.

    Ranges are cut at approximate quantiles of the order's first column
    (``approxQuantile`` and ``Bucketizer``). When that column has too few
    distinct quantiles and the order has more columns, the leading order
    columns that ``split_source`` has are cut as whole tuples instead (a
    bounded sample, about 64 rows per block, reaches the driver). Ties of a
    boundary go right, so every range is contiguous in the full order.
    """
    source = df if split_source is None else split_source
    leading = []
    for c in order:
        if c not in source.columns:
            break
        leading.append(c)
    if n <= 1 or not leading:
        return df.withColumn(name, F.lit(0))
    numeric = source.schema[leading[0]].dataType.typeName() in _NUMERIC_ORDER_TYPES
    if numeric:
        splits = _first_column_splits(source, leading[0], n)
        if len(leading) == 1 or len(splits) >= (n - 1) // 2:
            return _bucketize(df, leading[0], splits, name)
    # The first column barely varies (for example one large file): cut whole order tuples instead.
    return _tuple_ranges(df, leading, n, name, source)


def _first_column_splits(source: DataFrame, column: str, n: int) -> list[float]:
    x = "__order_x"
    qs = source.select(_order_value(source, column).alias(x)).approxQuantile(
        x, [i / n for i in range(1, n)], 1.0 / (4 * n)
    )
    return sorted({q for q in qs if math.isfinite(q)})


def _bucketize(df: DataFrame, column: str, splits: list[float], name: str) -> DataFrame:
    if not splits:
        return df.withColumn(name, F.lit(0))
    x = "__order_x"
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol=x, outputCol=name, handleInvalid="keep")
    src = df.withColumn(x, _order_value(df, column))
    return bucketizer.transform(src).withColumn(name, F.coalesce(F.col(name).cast("int"), F.lit(-1))).drop(x)


def _tuple_ranges(df: DataFrame, columns: list[str], n: int, name: str, source: DataFrame) -> DataFrame:
    not_null = F.lit(True)
    for c in columns:
        not_null = not_null & F.col(c).isNotNull()
    picked = source.select(*columns).where(not_null)
    total = picked.count()
    if total == 0:
        return df.withColumn(name, F.lit(0))
    fraction = min(1.0, SAMPLE_ROWS_PER_BLOCK * n / total)
    sample = sorted(tuple(r) for r in picked.sample(fraction=fraction, seed=17).collect())
    if not sample:
        return df.withColumn(name, F.lit(0))
    bounds = sorted({sample[(i * len(sample)) // n] for i in range(1, n)})
    types = {f.name: f.dataType for f in df.schema.fields}
    key = F.struct(*[F.col(c) for c in columns])

    def literal(t):
        return F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(columns, t)])

    def tree(lo: int, hi: int):
        # Blocks lo..hi; bounds[i] is the first tuple of block i + 1.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key < literal(bounds[mid - 1]), tree(lo, mid - 1)).otherwise(tree(mid, hi))

    return df.withColumn(name, tree(0, len(bounds)))


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Sequence[Running],
    blocks: int | None = None,
    split_source: DataFrame | None = None,
) -> DataFrame:
    """Add one column per spec holding its running value in ``order`` within ``keys``.

    Every input row is kept, with its columns unchanged. ``keys`` may be empty
    for a single global order. The block boundaries are approximate
    quantiles of the order, taken from ``split_source`` when given (any cheap
    frame with the leading order columns, such as the raw input scan, so that
    an expensive ``df`` is not computed an extra time), else from ``df``.
    """
    keys = list(keys)
    order = list(order)
    n = blocks or _default_blocks(df if split_source is None else split_source)
    blk, rn, nprev = "__blk", "__rn", "__nprev"
    order_cols = [F.col(c) for c in order]
    # A single order column keeps min_by/max_by on a primitive ordering, which
    # aggregates in a hash map; several columns need a struct ordering.
    order_struct = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)

    staged = _with_blocks(df, order, n, blk, split_source)

    w = Window.partitionBy(*keys, blk).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = [F.row_number().over(w).alias(rn)]
    summary_aggs = []
    for s in specs:
        frame = upto if s.inclusive else before
        lname, bname = f"__l_{s.name}", f"__b_{s.name}"
        if s.kind == "count":
            local_cols.append(F.count(F.lit(1)).over(frame).alias(lname))
            summary_aggs.append(F.count(F.lit(1)).alias(bname))
        elif s.kind == "sum":
            local_cols.append(F.sum(s.value()).over(frame).alias(lname))
            summary_aggs.append(F.sum(s.value()).alias(bname))
        elif s.kind == "max":
            local_cols.append(F.max(s.value()).over(frame).alias(lname))
            summary_aggs.append(F.max(s.value()).alias(bname))
        elif s.kind == "min":
            local_cols.append(F.min(s.value()).over(frame).alias(lname))
            summary_aggs.append(F.min(s.value()).alias(bname))
        elif s.kind == "first":
            local_cols.append(F.first(s.value()).over(upto).alias(lname))
            summary_aggs.append(F.min_by(s.value(), order_struct).alias(bname))
        elif s.kind == "latest":
            local_cols.append(F.last(s.value(), ignorenulls=True).over(upto).alias(lname))
            # Rows without a value have no order here, so max_by passes them over.
            summary_aggs.append(F.max_by(s.value(), F.when(s.value().isNotNull(), order_struct)).alias(bname))
        elif s.kind == "total":
            summary_aggs.append(F.sum(s.value()).alias(bname))
        else:  # previous
            local_cols.append(F.lag(s.value()).over(w).alias(lname))
            summary_aggs.append(F.max_by(s.value(), order_struct).alias(bname))

    local = staged.select("*", *local_cols)

    summary = staged.groupBy(*keys, blk).agg(*summary_aggs)
    ws = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.count(F.lit(1)).over(ws).alias(nprev)]
    for s in specs:
        bname, cname = f"__b_{s.name}", f"__c_{s.name}"
        if s.kind in ("count", "sum"):
            carry_cols.append(F.sum(bname).over(ws).alias(cname))
        elif s.kind == "max":
            carry_cols.append(F.max(bname).over(ws).alias(cname))
        elif s.kind == "min":
            carry_cols.append(F.min(bname).over(ws).alias(cname))
        elif s.kind == "first":
            carry_cols.append(F.first(bname).over(ws).alias(cname))
        elif s.kind == "latest":
            carry_cols.append(F.last(bname, ignorenulls=True).over(ws).alias(cname))
        elif s.kind == "total":
            carry_cols.append(F.sum(bname).over(Window.partitionBy(*keys)).alias(cname))
        else:
            carry_cols.append(F.last(bname).over(ws).alias(cname))
    carry = summary.select(*keys, blk, *carry_cols)

    joined = local.join(carry, on=[*keys, blk], how="inner")

    outputs = []
    for s in specs:
        ccol = F.col(f"__c_{s.name}")
        lcol = ccol if s.kind == "total" else F.col(f"__l_{s.name}")
        if s.kind == "total":
            out = ccol
        elif s.kind == "latest":
            out = F.coalesce(lcol, ccol)
        elif s.kind == "count":
            out = lcol + F.coalesce(ccol, F.lit(0))
        elif s.kind == "sum":
            out = F.when(F.col(nprev) > 0, F.coalesce(lcol + ccol, ccol, lcol)).otherwise(lcol)
        elif s.kind == "max":
            out = F.greatest(lcol, ccol)
        elif s.kind == "min":
            out = F.least(lcol, ccol)
        elif s.kind == "first":
            out = F.when(F.col(nprev) > 0, ccol).otherwise(lcol)
        else:
            out = F.when(F.col(rn) == 1, ccol).otherwise(lcol)
        outputs.append(out.alias(s.name))

    return joined.select(*df.columns, *outputs)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the cluster's checkpoint folder, when one is configured.

    Chained scans reuse their input in several branches; a reliable
    checkpoint computes it once and survives the loss of executors.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "n",
                  split_source: DataFrame | None = None) -> DataFrame:
    """Number each row 1, 2, ... in ``order`` within ``keys`` (a skew-safe ``row_number``)."""
    return running_aggregates(df, keys, order, [Running(name, "count")], split_source=split_source)
