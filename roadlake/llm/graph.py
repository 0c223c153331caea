"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shared import checkpointed

#: Links that one task may hold when it finishes a small remainder.
TASK_LINKS = 500_000


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node of at most ``TASK_LINKS`` links with one node of its component."""
    links = [np.stack([b["a"].to_numpy(), b["b"].to_numpy()]) for b in batches]
    if not links:
        return
    nodes, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, least)
            np.minimum.at(new, label[side], least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["node", "label"])


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b: long); nodes have equal labels exactly
    when a chain of links joins them.

    Each round points every node at the neighbour (or itself) that comes first in a random
    order and carries the links over to the nodes pointed at, which leaves a smaller graph
    with the same components.  Once at most ``task_links`` links are left, one task labels
    the rest.  An empty table gives an empty table.
    """
    links = checkpointed(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    pointers: list[DataFrame] = []
    while links.count() > task_links:
        both = links.union(links.select("b", "a"))
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(len(pointers))).alias("rank"), F.col(node).alias("node"))
        points = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("first"))
                              .select("node", F.least("first", rank("node"))["node"].alias("to")))
        pointers.append(points)
        for end in ("a", "b"):
            links = links.join(points.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = checkpointed(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = links.coalesce(1).mapInArrow(_solve, "node long, label long")

    def back(labels: DataFrame, points: DataFrame) -> DataFrame:
        known = labels.withColumnRenamed("node", "to")
        return points.join(known, "to", "left").select("node", F.coalesce("label", "to").alias("label"))

    return reduce(back, reversed(pointers), labels)
