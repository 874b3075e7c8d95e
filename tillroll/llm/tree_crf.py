"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node has a state. The log-potential of a (parent state, child state) pair is a sum of weights,
with one weight table per categorical feature of the child. Roots have a virtual parent in state 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

_STEPS, _STEP_SIZE, _RIDGE = 120, 0.3, 0.3


@dataclass(frozen=True)
class Forest:
    """A batch of trees, with nodes grouped by depth so that each level can be vectorized.

    `kind` maps each node to an index into `kinds`, the distinct feature tuples. Roots have parent -1.
    """

    parents: np.ndarray
    levels: list[np.ndarray]
    kind: np.ndarray
    kinds: list[tuple]

    @classmethod
    def of(cls, trees: Iterable[tuple[Sequence[int], Sequence[tuple]]]) -> Forest:
        """Build from each tree's per-node parents and features. Parents must precede children."""
        parents = []
        depths = []
        feature_ids = []
        feature_index = {}
        for tree_parents, features in trees:
            offset = len(parents)
            for parent in tree_parents:
                parents.append(parent + offset if parent >= 0 else -1)
                depths.append(depths[parents[-1]] + 1 if parent >= 0 else 0)
            feature_ids += [
                feature_index.setdefault(values, len(feature_index))
                for values in features
            ]
        levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        return cls(
            np.array(parents), levels, np.array(feature_ids), list(feature_index)
        )

    def edge_marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each (parent state, node state) pair for every node."""
        num_nodes, num_states, _ = log_potentials.shape
        # The extra row, at index -1, represents the roots' virtual parent.
        child_messages, belief = np.zeros((2, num_nodes + 1, num_states))
        edge_probs = np.empty_like(log_potentials)
        for level in reversed(self.levels):
            joint = log_potentials[level] + child_messages[level, None, :]
            message = np.logaddexp.reduce(joint, axis=2)
            edge_probs[level] = np.exp(joint - message[:, :, None])
            np.add.at(child_messages, self.parents[level], message)
        belief[-1, 0] = 1
        for level in self.levels:
            edge_probs[level] *= belief[self.parents[level], :, None]
            belief[level] = edge_probs[level].sum(axis=1)
        return edge_probs


@dataclass(frozen=True)
class TreeCrf:
    """A CRF with a table `weights[rows[position, value]]` per feature. Unseen values use row 0 (zeros)."""

    rows: dict[tuple, int]
    weights: np.ndarray
    possible: np.ndarray

    @classmethod
    def fit(
        cls, forest: Forest, states: np.ndarray, transition_mask: np.ndarray
    ) -> TreeCrf:
        """Maximize the likelihood of the nodes' `states` using Adam with L2 regularization.

        `transition_mask` marks the child states allowed for each parent state. The gradient is the
        expected count minus the observed count of each state pair, per feature.
        """
        features = dict.fromkeys(
            feature for values in forest.kinds for feature in enumerate(values)
        )
        rows = {feature: row for row, feature in enumerate(features, start=1)}
        weights = np.zeros((len(rows) + 1, *transition_mask.shape))
        model = cls(rows, weights, transition_mask)
        active_rows = model._active_rows(forest)
        observed_edges = (
            np.arange(len(states)),
            np.append(states, 0)[forest.parents],
            states,
        )
        first_moment, second_moment = np.zeros((2, *weights.shape))
        for step in range(_STEPS):
            residuals = forest.edge_marginals(
                model._log_potentials(active_rows)[forest.kind]
            )
            residuals[observed_edges] -= 1
            residual_sums = [
                np.bincount(forest.kind, column)
                for column in residuals.reshape(len(states), -1).T
            ]
            gradient = _RIDGE * weights
            np.add.at(
                gradient,
                active_rows,
                np.transpose(residual_sums).reshape(-1, 1, *transition_mask.shape),
            )
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            weights -= (
                _STEP_SIZE
                * (1 - step / _STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return model

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability of each state for every node."""
        log_potentials = self._log_potentials(self._active_rows(forest))
        return forest.edge_marginals(log_potentials[forest.kind]).sum(axis=1)

    def _active_rows(self, forest: Forest) -> np.ndarray:
        rows = [
            [self.rows.get(feature, 0) for feature in enumerate(values)]
            for values in forest.kinds
        ]
        return np.array(rows)

    def _log_potentials(self, active_rows: np.ndarray) -> np.ndarray:
        return np.where(self.possible, self.weights[active_rows].sum(axis=1), -np.inf)
