"""From votes to a span classifier, as in data programming (Ratner et al. 2016).

Expectation-maximisation estimates how often each labeler is right from how the labelers agree. That turns every
mention's votes into a probability, and a logistic regression learns those probabilities from the votes together
with the mention's shape, words and neighbours.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from holdfast.llm.logistic import sigmoid
from holdfast.llm.personal_data.labelers import (
    LABELERS,
    Mention,
    extract_lowercase_words,
    votes_on,
)

N_HASHED_FEATURES = 6

_FEATURE_HASH_BUCKETS = 1 << 16
# Every labeler starts out as if it had been right on 80% of 20 mentions, and is never taken for infallible.
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 20
_MAX_RELIABILITY = 0.99
# The chance that a mention is personal although no labeler says so.
_UNSUPPORTED_RATE = 0.02
_EM_STEPS = 100
_DESCENT_STEPS = 200
_MOMENTUM = 0.9
_L2 = 0.05


def traits_of(mention: Mention) -> tuple[int, ...]:
    """The hash buckets of `N_TRAITS` traits: kind, shape, first and last word, and the words on either side."""
    shape = re.sub(
        r"[^\W\d_A-Z]+", "a", re.sub("[A-Z]+", "A", re.sub(r"\d", "9", mention.value))
    )
    words, before, after = (
        extract_lowercase_words(text)
        for text in (mention.value, mention.before, mention.after)
    )
    traits = ("", shape, words[:1], words[-1:], before[-1:], after[:1])
    return tuple(
        zlib.crc32(f"{mention.kind}{no}{trait}".encode()) % _FEATURE_HASH_BUCKETS
        for no, trait in enumerate(traits)
    )


def _log_odds(reliabilities: np.ndarray) -> np.ndarray:
    return np.log(reliabilities / (1 - reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each labeler's chance of being right when it votes, from the rows of votes and how often each was cast."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        is_personal = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        right = counts @ ((votes > 0) * is_personal + (votes < 0) * (1 - is_personal))
        shares = (right + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = shares.clip(0.5, _MAX_RELIABILITY)
    return reliabilities


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on a mention's votes and hashed traits, with the reliabilities that taught it."""

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    trait_weights: np.ndarray

    @classmethod
    def train(
        cls,
        reliabilities: np.ndarray,
        votes: np.ndarray,
        traits: np.ndarray,
        counts: np.ndarray,
    ) -> SpanClassifier:
        """Fit to the labels that the reliabilities give the examples. Without examples the votes alone decide."""
        believed = _log_odds(reliabilities)
        labels = sigmoid(votes @ believed)
        labels = np.where(
            (votes > 0).any(axis=1), labels, np.minimum(labels, _UNSUPPORTED_RATE)
        )
        # Boilerplate must not drown out the mentions that occur once.
        emphasis = 1 + np.log(counts)
        # Every example is also shown without its votes, so that the traits learn to speak for themselves.
        votes = np.concatenate([votes, np.zeros_like(votes)])
        traits, labels, emphasis = (
            np.concatenate([values, values]) for values in (traits, labels, emphasis)
        )

        def per_weight(per_example: np.ndarray, vote_inputs: np.ndarray) -> np.ndarray:
            by_trait = np.bincount(
                traits.ravel(),
                np.repeat(per_example, N_HASHED_FEATURES),
                _FEATURE_HASH_BUCKETS,
            )
            return np.concatenate([per_example @ vote_inputs, by_trait])

        # A diagonal bound on the curvature gives every weight a step size that cannot overshoot.
        curvature = (
            per_weight(
                emphasis * (N_HASHED_FEATURES + np.abs(votes).sum(axis=1)) / 4,
                np.abs(votes),
            )
            + _L2
        )
        prior = np.concatenate([believed, np.zeros(_FEATURE_HASH_BUCKETS)])
        weights, step = prior.copy(), np.zeros_like(prior)
        vote_weights, trait_weights = np.split(weights, [len(LABELERS)])
        for _ in range(_DESCENT_STEPS):
            errors = (
                sigmoid(votes @ vote_weights + trait_weights[traits].sum(axis=1))
                - labels
            )
            step = (
                _MOMENTUM * step
                - (per_weight(emphasis * errors, votes) + _L2 * (weights - prior))
                / curvature
            )
            weights += step
        names = [labeler.__name__ for labeler in LABELERS]
        return cls(
            dict(zip(names, reliabilities.tolist())), vote_weights, trait_weights
        )

    def probabilities(self, mentions: Sequence[Mention]) -> np.ndarray:
        """For each of one or more mentions, the chance that it is personal data."""
        votes = np.array([*map(votes_on, mentions)])
        traits = np.array([*map(traits_of, mentions)])
        return sigmoid(
            votes @ self.vote_weights + self.trait_weights[traits].sum(axis=1)
        )
