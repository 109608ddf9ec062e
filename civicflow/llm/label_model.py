"""A generative label model that combines noisy votes into probabilities of a latent label.

Each voter (labelling function) has its own firing rate given the label, and may depend on one other
voter. The dependencies form a tree of the strongest correlations (Chow and Liu, 1968), so
correlated voters are not double-counted. Expectation maximisation fits the rates and the tree to
the row count of each vote pattern, of which there are at most ``2 ** num_voters``.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

MAX_VOTERS = 16

# Prior firing rates for negative and positive rows, and the strength of the prior as a
# pseudo-count of rows.
_PRIOR_RATES = np.array([0.002, 0.1])
_PRIOR_ROWS = 2.0
_PRIOR_SHARE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """``rates[voter, label, vote]`` is a voter's firing probability given label and parent vote.

    A voter with no parent has -1 in ``parents`` and its parent vote is treated as 0. ``known``
    holds the counts of labelled rows by label and vote pattern.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    known: np.ndarray

    @classmethod
    def fit(
        cls, votes_df: DataFrame, trust: list[float], num_iterations: int = 25
    ) -> "LabelModel":
        """Fit the model to the ``votes`` bitmask (one bit per voter) and nullable ``label`` columns.

        ``trust`` is an initial estimate of each voter's precision.
        """
        if len(trust) > MAX_VOTERS:
            raise ValueError(f"a label model takes at most {MAX_VOTERS} voters")
        label_aggs = (count_if(col("label") == label) for label in (0, 1))
        patterns = sorted(
            votes_df.groupBy("votes").agg(count("*"), *label_aggs).collect()
        )
        votes, counts, *label_counts = np.array(patterns, np.int64).reshape(-1, 4).T
        vote_matrix = _bits(votes, len(trust))
        label_count_table = np.zeros((2, 1 << len(trust)))
        label_count_table[:, votes] = label_counts
        posteriors = 1 - np.prod(1 - vote_matrix * np.array(trust), axis=1)
        for _ in range(num_iterations):
            model = cls(
                *_estimate_parameters(
                    vote_matrix, counts * np.stack([1 - posteriors, posteriors])
                ),
                label_count_table,
            )
            posteriors = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each vote pattern.

        The model's estimate is averaged with the pattern's labelled rows, weighted as one extra row.
        """
        voters = np.arange(len(self.parents))
        vote_matrix = _bits(votes, len(voters))
        rates = self.rates[voters, :, _get_parent_votes(vote_matrix, self.parents)]
        negative, positive = (
            np.where(vote_matrix[:, :, None], rates, 1 - rates).prod(axis=1).T
        )
        positive = positive * self.positive_share
        model_prob = positive / (positive + negative * (1 - self.positive_share))
        return (self.known[1, votes] + model_prob) / (
            self.known[:, votes].sum(axis=0) + 1
        )


def _estimate_parameters(
    vote_matrix: np.ndarray, soft_counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Estimate the positive share, parents and rates from ``soft_counts[label, pattern]``."""
    parents = _build_dependency_tree(vote_matrix, soft_counts)
    marginal_rates = ((soft_counts @ vote_matrix).T + _PRIOR_ROWS * _PRIOR_RATES) / (
        soft_counts.sum(axis=1) + _PRIOR_ROWS
    )
    rates = [
        ((soft_counts @ (vote_matrix * parent_mask)).T + _PRIOR_ROWS * marginal_rates)
        / ((soft_counts @ parent_mask).T + _PRIOR_ROWS)
        for parent_mask in (
            1 - _get_parent_votes(vote_matrix, parents),
            _get_parent_votes(vote_matrix, parents),
        )
    ]
    positive_share = (soft_counts[1].sum() + _PRIOR_ROWS * _PRIOR_SHARE) / (
        soft_counts.sum() + _PRIOR_ROWS
    )
    return float(positive_share), parents, np.stack(rates, axis=2)


def _build_dependency_tree(
    vote_matrix: np.ndarray, soft_counts: np.ndarray
) -> np.ndarray:
    """Return each voter's parent in the spanning forest that maximises the log-likelihood gain.

    An edge is kept only if its gain exceeds the BIC penalty for its two extra rates.
    """
    num_voters = vote_matrix.shape[1]
    gains = np.zeros((num_voters, num_voters))
    for weights in soft_counts:
        for left in (vote_matrix, 1 - vote_matrix):
            for right in (vote_matrix, 1 - vote_matrix):
                observed = (left.T * weights) @ right + 1e-9
                expected = (
                    np.outer(weights @ left, weights @ right) / (weights.sum() + 1e-9)
                    + 1e-9
                )
                gains += observed * np.log(observed / expected)
    parents = np.full(num_voters, -1)
    visited = np.arange(num_voters) == 0
    while not visited.all():
        candidate_gains = np.where(visited[:, None] & ~visited, gains, -np.inf)
        parent, child = np.unravel_index(
            candidate_gains.argmax(), candidate_gains.shape
        )
        visited[child] = True
        if gains[parent, child] > np.log(soft_counts.sum() + 1):
            parents[child] = parent
    return parents


def _get_parent_votes(vote_matrix: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return vote_matrix[:, parents] * (parents >= 0)


def _bits(votes: np.ndarray, num_voters: int) -> np.ndarray:
    return votes[:, None] >> np.arange(num_voters) & 1
