"""Running (prefix) aggregates that stay balanced when one key holds many rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one task,
so one hot key (a factory-default device id, a whole topic) turns into one straggler
holding a third of the data.  Prefix sums and maxima are associative, so they are
computed in two levels instead:

1. cut the ordering into ``chunks`` contiguous ranges of the leading order column,
   using quantile bounds from one mergeable sketch aggregate; each row's chunk is the
   number of bounds at or below its value, so a hot key is spread over many chunks;
2. run the running aggregate inside each ``(key, chunk)`` and total each chunk;
3. prefix the chunk totals per key (one row per chunk: a table far smaller than the
   data) and join that offset back to the chunk's rows.

Chunk ids are computed from the data itself, not from task or partition numbers, so a
stage recomputed after an executor loss assigns every row to the same chunk again.
Only built-in expressions are used, so each stage stays in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


# Chunks per ordering: enough to spread a key holding a third of the data over many
# tasks, few enough that the chunk expression and the per-chunk offsets stay small.
MAX_CHUNKS = 256


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out`` = ``how`` ('sum' or 'max') of ``column``."""

    out: str
    how: str
    column: Column | str

    def expr(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column


def _agg(how: str, c: Column) -> Column:
    if how == "sum":
        return F.sum(c)
    if how == "max":
        return F.max(c)
    raise ValueError(f"unsupported running aggregate {how!r}")


def _combine(how: str, before: Column, local: Column) -> Column:
    # NULL means "no non-NULL input yet", on either side.
    if how == "sum":
        return F.when(before.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0)))
    return F.greatest(before, local)


def _numeric(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name)).cast("double")
    return F.col(name).cast("double")


def chunk_bounds(df: DataFrame, column: str, chunks: int, accuracy: int = 1000) -> list[float]:
    """``chunks - 1`` approximate quantiles of ``column`` (as a number), ascending and distinct."""
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    row = df.select(F.percentile_approx(_numeric(df, column), probs, accuracy).alias("q")).first()
    values = row["q"] if row is not None and row["q"] is not None else []
    return sorted({float(v) for v in values if v is not None})


def chunk_of(df: DataFrame, column: str, bounds: list[float]) -> Column:
    """The chunk of each row: how many ``bounds`` lie at or below its ``column`` value.

    A balanced tree of comparisons: O(log n) per row, plain expressions only.
    """
    value = _numeric(df, column)

    def count_at_or_below(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value >= F.lit(bounds[mid]), count_at_or_below(mid + 1, hi)).otherwise(
            count_at_or_below(lo, mid))

    return F.coalesce(count_at_or_below(0, len(bounds)), F.lit(0))


def running(df: DataFrame, partition_by: list[str], order_by: list[str], specs: list[Running],
            exclusive: bool = False, chunks: int | None = None) -> DataFrame:
    """Add running aggregates over rows ordered by ``order_by`` within ``partition_by``.

    With ``exclusive`` the aggregate covers strictly earlier rows, otherwise this row
    and all earlier ones.  NULL inputs add nothing; the result is NULL while every input
    so far is NULL.  ``order_by`` must order rows uniquely within a partition key, and
    partition keys must not be NULL.  ``chunks`` defaults to
    ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    n = min(chunks or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_CHUNKS)
    bounds = chunk_bounds(df, order_by[0], n)
    values = {f"_v{i}": s.expr() for i, s in enumerate(specs)}
    chunked = df.select("*", *[v.alias(k) for k, v in values.items()],
                        chunk_of(df, order_by[0], bounds).alias("_chunk"))
    in_chunk = Window.partitionBy(*partition_by, "_chunk").orderBy(*order_by)
    frame = in_chunk.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    local = chunked
    for i, s in enumerate(specs):
        local = local.withColumn(f"_l{i}", _agg(s.how, F.col(f"_v{i}")).over(frame))
    # Chunk totals straight from the input: a partial aggregate, so only one row per
    # (key, chunk) and map task is shuffled, never the rows themselves.
    # Key columns are renamed on the totals side: both sides stem from the same rows, and
    # distinct names keep the join unambiguous.
    keys = [f"_p{j}" for j in range(len(partition_by))]
    totals = chunked.groupBy(*[F.col(k).alias(a) for k, a in zip(partition_by, keys)],
                             F.col("_chunk").alias("_c")).agg(
        *[_agg(s.how, F.col(f"_v{i}")).alias(f"_t{i}") for i, s in enumerate(specs)])
    earlier = Window.partitionBy(*keys).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_c", *[
        _agg(s.how, F.col(f"_t{i}")).over(earlier).alias(f"_b{i}") for i, s in enumerate(specs)])
    on = F.col("_chunk") == F.col("_c")
    for k, a in zip(partition_by, keys):
        on = on & (F.col(k) == F.col(a))
    joined = local.join(offsets, on, "left")
    return joined.select(*df.columns, *[
        _combine(s.how, F.col(f"_b{i}"), F.col(f"_l{i}")).alias(s.out) for i, s in enumerate(specs)])
