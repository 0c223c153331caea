"""As-of join: attach to each left row the latest right row of the same key at or before it.

Spark has no native as-of join.  Pairing every left row with every earlier right row
of its key would explode on a busy key, so instead both sides are unioned and scanned
in time order: a running ``last non-NULL`` carries the latest right row forward to each
left row.  The lookback bound cuts the scan into time buckets of that length; each
right row is also copied into the following bucket, so a bucket holds everything a
left row in it can match.  Work per bucket is linear in its rows, and a hot key is
spread over as many buckets as its time span covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, time: str, tolerance_s: int,
              right_cols: list[str], right_tiebreak: str) -> DataFrame:
    """For each ``left`` row, the ``right`` row of the same ``key`` with the greatest
    ``time`` not after the left time and at most ``tolerance_s`` seconds before it.

    Among right rows at the same time the smallest ``right_tiebreak`` wins.  Unmatched
    left rows keep NULL right columns.  Returns the left columns then ``right_cols``
    (``right_cols`` must include ``time`` under a new name if the match time is wanted:
    the right time comes back as ``_right_time``).
    """
    span = tolerance_s * 1_000_000

    def bucket(c: str):
        return F.floor(F.unix_micros(F.col(c)) / span).cast("bigint")

    payload = F.struct(F.col(time).alias("_rt"), *[F.col(c) for c in right_cols])
    payload_type = right.select(payload.alias("_p")).schema["_p"].dataType
    lcols = left.columns
    l_side = left.select(*[F.col(c) for c in lcols], F.col(key).alias("_k"), F.col(time).alias("_t"),
                         bucket(time).alias("_b"), F.lit(1).alias("_side"), F.lit(None).cast("string").alias("_tb"),
                         F.lit(None).cast(payload_type).alias("_r"))
    r_base = right.select(F.col(key).alias("_k"), F.col(time).alias("_t"), bucket(time).alias("_b0"),
                          F.col(right_tiebreak).cast("string").alias("_tb"), payload.alias("_r"))
    r_side = r_base.select("_k", "_t", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)).alias("_b"), "_tb", "_r")
    r_side = r_side.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols],
                           "_k", "_t", "_b", F.lit(0).alias("_side"), "_tb", "_r")
    both = l_side.unionByName(r_side)
    # Right rows sort before left rows at equal time; among right rows at one time the
    # smallest tiebreak comes last, so it is the one carried forward.
    scan = (Window.partitionBy("_k", "_b")
            .orderBy(F.col("_t"), F.col("_side"), F.col("_tb").desc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("_m", F.last("_r", ignorenulls=True).over(scan)).filter(F.col("_side") == 1)
    in_range = F.col("_m._rt") >= F.col("_t") - F.expr(f"INTERVAL {tolerance_s} SECONDS")
    match = F.when(in_range, F.col("_m"))
    return carried.select(*lcols, match.alias("_match")).select(
        *lcols, F.col("_match._rt").alias("_right_time"), *[F.col(f"_match.{c}").alias(c) for c in right_cols])
