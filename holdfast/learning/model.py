"""Model format: a bias plus symmetric (oblivious) trees, which use one split for all nodes in a level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache
from itertools import batched, zip_longest
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a batch of leaf indices fits in the CPU cache.
_MAX_LEAF_INDICES_PER_BATCH = 1 << 18


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margins))


class Split(NamedTuple):
    """A split condition: `feature > threshold`, or `feature == category` if there is no threshold."""

    feature: str | None
    threshold: float | None
    category: str | None


class InputBatch:
    """A batch of rows to score, built from double and string columns. Split results are cached."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.n_rows = rows.num_rows
        self._numbers: dict[str, np.ndarray] = {}
        self._categories: dict[str, tuple[list[str], np.ndarray]] = {}
        self._tested: dict[Split, np.ndarray] = {}
        for name, values in zip(rows.schema.names, rows.columns):
            if pa.types.is_floating(values.type):
                self._numbers[name] = values.to_numpy(zero_copy_only=False)
            else:
                encoded = values.dictionary_encode()
                self._categories[name] = (
                    encoded.dictionary.to_pylist(),
                    encoded.indices.fill_null(-1).to_numpy(),
                )

    def _test(self, split: Split) -> np.ndarray:
        if split.threshold is None:
            categories, codes = self._categories.get(split.feature, ([], None))
            if split.category in categories:
                return codes == categories.index(split.category)
        elif split.feature in self._numbers:
            return self._numbers[split.feature] > split.threshold
        return np.zeros(self.n_rows, bool)

    def holds(self, split: Split) -> np.ndarray:
        """Return a 0/1 mask of rows that satisfy the split. Null, NaN, unknown or wrongly typed inputs give 0."""
        if split not in self._tested:
            self._tested[split] = self._test(split).view(np.uint8)
        return self._tested[split]

    def positions(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return leaf indices with shape (n_trees, n_rows). Each level is vectorized across all trees."""
        shape = (len(trees), self.n_rows)
        padding = np.zeros(self.n_rows, np.uint8)
        levels = list(
            zip_longest(
                *(map(self.holds, tree.splits) for tree in trees), fillvalue=padding
            )
        )
        leaf_indices = np.zeros(shape, np.min_scalar_type((1 << len(levels)) - 1))
        for level in reversed(levels):
            leaf_indices += leaf_indices
            leaf_indices += np.concatenate(level).reshape(shape)
        return leaf_indices


class Tree(NamedTuple):
    """A symmetric tree. Bit i of a row's leaf index is set if and only if the row satisfies split i."""

    splits: tuple[Split, ...]
    leaves: np.ndarray


class TreeModel(NamedTuple):
    """A classifier whose log odds are the bias plus one leaf value from each tree."""

    bias: float
    trees: tuple[Tree, ...]

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> TreeModel:
        """Deserialize a model from a model store row or the output of `to_document`."""
        # Trees reuse the same few splits. Interning them keeps the serialized model sent to tasks small.
        intern_split = cache(Split)
        trees = tuple(
            Tree(
                tuple(
                    intern_split(*(split[name] for name in Split._fields))
                    for split in tree["splits"]
                ),
                np.array(tree["leaves"], np.float64),
            )
            for tree in document["trees"]
        )
        if any(tree.leaves.shape != (1 << len(tree.splits),) for tree in trees):
            raise ValueError("a tree with k splits must have 2^k leaves")
        return cls(document["bias"], trees)

    def to_document(self) -> dict[str, Any]:
        """Serialize the model to the model store format."""
        trees = [
            {
                "splits": [split._asdict() for split in tree.splits],
                "leaves": tree.leaves.tolist(),
            }
            for tree in self.trees
        ]
        return {"bias": self.bias, "trees": trees}

    @property
    def features(self) -> set[str | None]:
        return {split.feature for tree in self.trees for split in tree.splits}

    def probabilities(self, inputs: InputBatch) -> np.ndarray:
        """Predict the churn probability for each row."""
        margins = np.full(inputs.n_rows, self.bias, np.float64)
        for trees in batched(
            self.trees, 1 + _MAX_LEAF_INDICES_PER_BATCH // (1 + inputs.n_rows)
        ):
            for tree, leaf_indices in zip(trees, inputs.positions(trees)):
                margins += tree.leaves.take(leaf_indices, mode="wrap")
        return sigmoid(margins)


class ModelKey(NamedTuple):
    """Identifies a model by its account segment and feature view."""

    segment: str
    feature_view: str

    @property
    def name(self) -> str:
        return f"{self.segment}_{self.feature_view}"


class Ensemble(NamedTuple):
    """The models from one directory or training run."""

    models: Mapping[ModelKey, TreeModel]

    @property
    def segments(self) -> list[str]:
        return sorted({key.segment for key in self.models})

    @property
    def views(self) -> list[str]:
        return sorted({key.feature_view for key in self.models})

    @property
    def features(self) -> set[str | None]:
        return set().union(*(model.features for model in self.models.values()))

    def probabilities(self, rows: pa.RecordBatch) -> np.ndarray:
        """Score rows with the models for their `segment`. Return a rows-by-`views` matrix, NaN for missing models."""
        views = self.views
        scores = np.full((rows.num_rows, len(views)), np.nan)
        for segment in self.segments:
            segment_mask = (
                pc.equal(rows["segment"], segment)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            if segment_mask.any():
                inputs = InputBatch(rows.filter(segment_mask))
                for key, model in self.models.items():
                    if key.segment == segment:
                        scores[segment_mask, views.index(key.feature_view)] = (
                            model.probabilities(inputs)
                        )
        return scores
