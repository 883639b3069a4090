"""Class votes of a random forest, worked out for many rows at once.

MLlib's own scoring takes a row through one tree after another and adds up the
boxed class counts of every leaf anew.  With 200 trees and dozens of classes
that takes over a millisecond a row.  Here each leaf's shares are worked out
once, and NumPy takes a block of rows through all trees together.  The votes are
added up in MLlib's order, so they are the same to the last bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that go through the trees together.
BLOCK = 500


class Forest:
    """The nodes of all trees, one tree after the other.

    ``nodes`` is the table that MLlib saves for a forest.  It comes to the driver,
    as the forest itself does: its size depends on the trees, not on the rows
    to score.
    """

    def __init__(self, nodes: DataFrame):
        node = F.col("nodeData")
        found = nodes.select(
            "treeID", node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
            node["split"]["featureIndex"].alias("feature"), node["split"]["numCategories"].alias("categories"),
            node["split"]["leftCategoriesOrThreshold"].alias("test"),
            F.when(node["leftChild"] < 0, node["impurityStats"]).alias("counts"),
        ).toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, left, right, feature, categories = (
            found[c].to_numpy() for c in ("id", "left", "right", "feature", "categories"))
        place = np.arange(len(ids))
        root = place - ids
        leaf = left < 0
        self.roots = place[ids == 0]
        # A leaf leads to itself, whatever is tested there.
        self.left = np.where(leaf, place, root + left)
        self.right = np.where(leaf, place, root + right)
        self.feature = np.where(leaf, 0, feature)
        # Numbers up to the threshold go left, and so do the categories that are listed.
        self.by_category = categories >= 0
        self.threshold = np.zeros(len(ids))
        self.goes_left = np.zeros((len(ids), max(categories.max(), 1)), bool)
        tests = found["test"].chunk(0)
        owner, value = pc.list_parent_indices(tests).to_numpy(), tests.flatten().to_numpy()
        listed = self.by_category[owner]
        self.threshold[owner[~listed]] = value[~listed]
        self.goes_left[owner[listed], value[listed].astype(int)] = True
        counts = found["counts"].chunk(0).flatten().to_numpy().reshape(leaf.sum(), -1)
        self.shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)  # a tree grown on no rows has no votes
        self.leaf = np.cumsum(leaf) - 1

    def votes(self, features: np.ndarray) -> np.ndarray:
        """The sum of the trees' class shares for each row of ``features``."""
        row = np.arange(len(features))[:, None]
        node, last = np.tile(self.roots, (len(features), 1)), None
        while last is None or (node != last).any():
            value = features[row, self.feature[node]]
            left = value <= self.threshold[node]
            listed = self.by_category[node]
            left[listed] = self.goes_left[node[listed], value[listed].astype(int)]
            last, node = node, np.where(left, self.left[node], self.right[node])
        votes = np.zeros((len(features), self.shares.shape[1]))
        for leaves in self.leaf[node].T:
            votes += self.shares[leaves]
        return votes

    def best(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most votes, the first of equals, and its probability."""
        classes, shares = [], []
        for start in range(0, len(features), BLOCK):
            votes = self.votes(features[start:start + BLOCK])
            total = np.cumsum(votes, axis=1)[:, -1]  # in the order of the classes, unlike sum()
            classes.append(votes.argmax(axis=1))
            shares.append(votes.max(axis=1) / np.where(total > 0, total, 1))
        return np.concatenate(classes), np.concatenate(shares)
