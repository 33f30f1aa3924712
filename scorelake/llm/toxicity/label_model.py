"""A generative label model that combines labelling function (LF) votes into probabilistic labels.

The true label is latent. Conditioned on it, the LFs form a dependency forest in which each vote may
also depend on the parent's vote, so correlated LFs are not double-counted. The structure (Chow and
Liu, 1968) and the probabilities are learned jointly by expectation maximisation. This is data
programming (Ratner et al., 2016); ground-truth labels help but are not required.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_LABELLING_FUNCTIONS = 20
ITERATIONS = 100
MIN_CORRELATION = 0.25

# Pseudocount per class, and an LF's prior vote rates on its own class and on the opposite class.
_PRIOR_PSEUDOCOUNT = 2.0
_PRIOR_RIGHT, _PRIOR_WRONG = 0.2, 0.02


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, a, j, b]`` is the joint probability of label y, LF i voting a and LF j voting b.

    A vote is encoded as 1 and an abstention as 0.
    """

    joint: np.ndarray
    says_toxic: np.ndarray

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given its vote mask (one bit per LF)."""
        votes = _unpack_votes(vote_masks, len(self.says_toxic))
        marginals = self._single
        class_priors = marginals[:, 0].sum(axis=1, keepdims=True)
        log_joint = np.log(class_priors)
        for lf, parent in enumerate(self.parents):
            pair_probs = self.joint[:, lf, votes[:, lf], parent, votes[:, parent]]
            parent_probs = (
                class_priors if parent == lf else marginals[:, parent, votes[:, parent]]
            )
            log_joint = log_joint + np.log(pair_probs / parent_probs)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each LF when it does not abstain."""
        p_clean, p_toxic = self._single[:, :, 1]
        return np.where(self.says_toxic, p_toxic, p_clean) / (p_clean + p_toxic)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations of LF votes after controlling for the label, from -1 to 1."""
        vote_probs = self._single[:, :, 1]
        class_priors = self._single[:, 0].sum(axis=1)
        independent_probs = np.einsum(
            "yi,yj,y->ij", vote_probs, vote_probs, 1 / class_priors
        )
        covariance = self.joint[:, :, 1, :, 1].sum(axis=0) - independent_probs
        std_devs = np.sqrt(covariance.diagonal())
        return covariance / np.outer(std_devs, std_devs)

    @property
    def parents(self) -> np.ndarray:
        """Each LF's parent in the maximum-correlation spanning forest; a root is its own parent.

        Weak correlations are pruned because, if modelled, they could absorb the label's own signal.
        """
        correlations = self.correlations
        parents = np.arange(len(self.says_toxic))
        visited = parents == 0
        while not visited.all():
            edge_weights = np.where(np.outer(visited, ~visited), correlations, -np.inf)
            parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
            visited[child] = True
            if edge_weights.max() >= MIN_CORRELATION:
                parents[child] = parent
        return parents

    @property
    def _single(self) -> np.ndarray:
        return np.einsum("yiaia->yia", self.joint)


def fit_label_model(
    vote_masks: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    says_toxic: Sequence[bool],
) -> LabelModel:
    """Fit the model to the ``counts`` of texts per vote mask and label (NaN if unlabelled).

    The total weight of unlabelled texts is capped at the labelled count plus 1,000. Otherwise, a
    large corpus would bias the latent label towards whatever best clusters the data.
    """
    says_toxic = np.array(says_toxic)
    votes = _unpack_votes(vote_masks, len(says_toxic))
    is_unlabelled = np.isnan(labels)
    scale = min(
        1.0, (counts[~is_unlabelled].sum() + 1000) / max(counts[is_unlabelled].sum(), 1)
    )
    weights = np.where(is_unlabelled, counts * scale, counts)

    indicators = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(-1, 2 * len(says_toxic))
        .astype(float)
    )
    prior = _prior_counts(says_toxic)
    p_toxic = np.where(votes @ np.where(says_toxic, 1, -1) > 0, 0.99, 0.01)
    for _ in range(ITERATIONS):
        p_toxic = np.where(is_unlabelled, p_toxic, labels)
        expected_counts = [
            (indicators.T * (weights * p_class)) @ indicators
            for p_class in (1 - p_toxic, p_toxic)
        ]
        joint = (prior + np.reshape(expected_counts, prior.shape)) / (
            weights.sum() + 2 * _PRIOR_PSEUDOCOUNT
        )
        model = LabelModel(joint, says_toxic)
        p_toxic = model.posterior(vote_masks)
    return model


def _unpack_votes(vote_masks: np.ndarray, n_lfs: int) -> np.ndarray:
    return (vote_masks[:, None] >> np.arange(n_lfs) & 1).astype(np.int8)


def _prior_counts(says_toxic: np.ndarray) -> np.ndarray:
    vote_probs = np.where([~says_toxic, says_toxic], _PRIOR_RIGHT, _PRIOR_WRONG)
    marginals = np.stack([1 - vote_probs, vote_probs], axis=2)
    pair_probs = np.einsum("yia,yjb->yiajb", marginals, marginals)
    for lf in range(len(says_toxic)):
        pair_probs[:, lf, :, lf] = marginals[:, lf, :, None] * np.eye(2)
    return _PRIOR_PSEUDOCOUNT * pair_probs
