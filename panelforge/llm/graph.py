"""Connected components of links between rows, for the near-duplicate operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` items over the links left-right."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has the long columns ``a`` and ``b``; order, repeats and self-links don't matter.
    Returns ``node``, ``component`` (the smallest node reachable) for every node but the smallest
    of its component.

    Alternates two rounds until nothing changes: larger neighbours move to a node's smallest
    neighbour, then a node's smaller neighbours do. Links never grow in number. Every round's
    result is a table in the shared checkpoint folder, so both sides of each join are plain
    shuffles, which adaptive execution splits where one node has very many links."""
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a != b").distinct(), "links")
    state = None
    while True:
        neighbours = links.select("b", "a").union(links.select("a", "b")).toDF("b", "near")
        lowest = materialize(neighbours.groupBy("b").agg(F.min("near").alias("near")), "lowest")
        links = materialize(
            links.join(lowest, "b").select("a", F.least("b", "near").alias("b")).distinct(),
            "links")
        parents = materialize(links.groupBy("a").agg(F.min("b").alias("low")), "parents")
        links = materialize(
            links.join(parents, "a").filter("b != low").select(F.col("b").alias("a"), "low")
            .union(parents).toDF("a", "b").distinct(), "links")
        last, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.toDF("node", "component")
