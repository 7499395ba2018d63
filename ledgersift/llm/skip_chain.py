"""A skip-chain conditional random field (Sutton and McCallum 2004) with loopy belief propagation.

Each token is labelled as outside or as one of the entity types. Scores are log-odds relative to
outside, and an edge adds its pairwise potential when both endpoints have the same entity type.

Chain edges connect adjacent tokens. Skip edges connect all mentions of a word in a document. They
form a star around the most confident mention rather than a clique, which keeps the graph linear in
the document length; repeated multi-word names introduce cycles. A skip edge's potential depends on
the words and contexts at both endpoints. As a result, one confident mention labels any number of
neutral ones, evidence from uncertain mentions accumulates, and repetition alone yields no entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.descent import minimize_adam

# Number of distinct gap types and word types that tokens can have.
GAP_KINDS, WORD_KINDS = 8, 4
# Thresholds on a mention's confidence: the log-odds that its local context alone indicates an
# entity. A mention that exceeds none of them is neutral.
_SUGGESTIVE, _DOUBTFUL, _CLEAR = -4.0, -1.8, 0.0
# Confidence scores must be calibrated rather than sharp, so their weights get a stronger penalty.
_GRADING_PENALTY = 1.0
# A skip edge's hub is below doubtful, doubtful, doubtful with a suggestive spoke, or clear.
_NUM_GRADES = 4
_NUM_EDGE_KINDS = GAP_KINDS + 2 * WORD_KINDS * _NUM_GRADES
# Missing a repeated mention leaks it, so training enforces a margin (Gimpel and Smith 2010).
_SKIP_EDGE_MARGIN = 3.0
# There are too few pairwise parameters to overfit, so light regularization is enough.
_PAIRWISE_PENALTY = 0.002
# Short examples barely constrain edges between neutral mentions, but a long text sums thousands.
_NEUTRAL_EDGES = slice(GAP_KINDS, GAP_KINDS + 2 * WORD_KINDS)
_NEUTRAL_PENALTY = 400.0

_UNDAMPED_SWEEPS, _DAMPING = 8, 0.5


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of documents, in reading order."""

    features: Sequence[np.ndarray]  # one array of per-token features for each template
    gaps: np.ndarray  # gap type before each token; 0 marks the start of a document
    words: np.ndarray  # word type of each token
    likeness: np.ndarray  # key shared by similar tokens within a document
    spelling: np.ndarray  # key shared by tokens with identical spelling


class Edges(NamedTuple):
    heads: np.ndarray
    tails: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class PropagationSchedule:
    """Stop message passing when all updates are below ``tolerance``, or after ``max_sweeps``."""

    tolerance: float = 0.01
    max_sweeps: int = 500


@dataclass(frozen=True)
class Beliefs:
    """The result of belief propagation. ``unsettled`` lists the nodes that did not converge."""

    scores: np.ndarray
    messages: (
        np.ndarray
    )  # all head-to-tail messages, followed by all tail-to-head messages
    unsettled: np.ndarray

    def agreements(self, edges: Edges, pairwise: np.ndarray) -> np.ndarray:
        """Return, per edge and entity type, the probability that both endpoints have that type."""
        forward, backward = np.split(self.messages, 2)
        joint = scores_to_probabilities(
            self.scores[edges.heads] - backward
        ) * scores_to_probabilities(self.scores[edges.tails] - forward)
        weighted = joint * np.exp(pairwise)[edges.kinds]
        return weighted / (1 + _row_sums(weighted - joint))[:, None]


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with unary ``weights[feature]`` and pairwise ``bonds[edge type, entity type]``.

    Both are log-potentials. ``weights`` has one row per known feature in ``features``, plus a final
    zero row for unknown ones. Its first column scores a token's confidence from local context
    alone, and the remaining columns score each entity type.
    """

    features: np.ndarray
    weights: np.ndarray
    bonds: np.ndarray
    schedule: PropagationSchedule = PropagationSchedule()

    def infer(self, tokens: Tokens) -> Beliefs:
        unary = _scores(_encode_features(tokens, self.features), self.weights)
        return propagate_beliefs(
            unary[:, 1:], build_edges(tokens, unary[:, 0]), self.bonds, self.schedule
        )

    @classmethod
    def fit(
        cls,
        batches: Sequence[Tokens],
        labels: Sequence[np.ndarray],
        context_labels: Sequence[np.ndarray],
        penalty: float = 0.1,
        epochs: int = 9,
        min_count: int = 8,
    ) -> SkipChainCrf:
        """Maximize the regularized likelihood of the labels, approximating marginals with beliefs.

        ``labels`` has one 0/1 column per entity type. ``context_labels`` has a single column that
        marks tokens identifiable as entities from local context alone. An edge-free model is fitted
        to it first and determines the skip edges. Features seen fewer than ``min_count`` times are
        dropped to prevent overfitting.
        """
        all_features = np.concatenate(
            [row for tokens in batches for row in tokens.features]
        )
        unique_features, counts = np.unique(all_features, return_counts=True)
        features = unique_features[counts >= min_count]
        feature_ids = [_encode_features(tokens, features) for tokens in batches]
        num_features = len(features) + 1

        no_edges = [Edges(*np.zeros((3, 0), int))] * len(batches)
        confidence_weights, _ = _fit_parameters(
            feature_ids,
            no_edges,
            context_labels,
            num_features,
            _GRADING_PENALTY,
            epochs,
        )
        graphs = [
            build_edges(tokens, _scores(ids, confidence_weights)[:, 0])
            for tokens, ids in zip(batches, feature_ids)
        ]
        weights, pairwise = _fit_parameters(
            feature_ids, graphs, labels, num_features, penalty, epochs
        )
        return cls(
            features,
            np.hstack([confidence_weights, weights]).astype(np.float32),
            pairwise,
        )


def build_edges(tokens: Tokens, confidence: np.ndarray) -> Edges:
    """Build the chain edges and a star of skip edges for each repeated word.

    The hub of a star is the mention with the highest ``confidence``; ties go to the earliest.
    """
    encoded = pa.array(tokens.likeness).dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.intp)
    num_words = len(encoded.dictionary)
    max_confidence = np.full(num_words, -np.inf, confidence.dtype)
    hub_by_word = np.full(num_words, len(word_ids))
    np.maximum.at(max_confidence, word_ids, confidence)
    candidates = np.flatnonzero(confidence == max_confidence[word_ids])
    np.minimum.at(hub_by_word, word_ids[candidates], candidates)

    spokes = np.flatnonzero(hub_by_word[word_ids] != np.arange(len(word_ids)))
    hubs = hub_by_word[word_ids[spokes]]
    uncertain_grades = (confidence[hubs] > _DOUBTFUL) * (
        1 + (confidence[spokes] > _SUGGESTIVE)
    )
    grades = np.where(confidence[hubs] > _CLEAR, _NUM_GRADES - 1, uncertain_grades)
    spelling_differs = tokens.spelling[hubs] != tokens.spelling[spokes]
    skip_kinds = (
        GAP_KINDS + 2 * (WORD_KINDS * grades + tokens.words[spokes]) + spelling_differs
    )
    chain_tails = np.flatnonzero(tokens.gaps)
    return Edges(
        *map(
            np.append,
            (chain_tails - 1, chain_tails, tokens.gaps[chain_tails]),
            (hubs, spokes, skip_kinds),
        )
    )


def propagate_beliefs(
    unary: np.ndarray,
    edges: Edges,
    pairwise: np.ndarray,
    schedule: PropagationSchedule = PropagationSchedule(),
) -> Beliefs:
    """Run sum-product message passing on an arbitrary graph, given each node's ``unary`` scores.

    Each sweep recomputes only the messages whose sender was updated, so work is concentrated on
    uncertain regions. Updates below the tolerance are skipped, which makes a document's result
    independent of the other documents in its batch.
    """
    senders = np.append(edges.heads, edges.tails)
    receivers = np.append(edges.tails, edges.heads)
    kinds = np.tile(edges.kinds, 2)
    gains = np.expm1(pairwise)
    scores = unary.astype(float)
    messages = np.zeros((len(senders), unary.shape[1]))

    # Messages start at zero; this is an upper bound on the first message a node would send.
    upper_bounds = (
        np.expm1(np.abs(pairwise)).max(axis=1)[kinds]
        * _row_sums(scores_to_probabilities(unary))[senders]
    )
    active = np.flatnonzero(upper_bounds >= schedule.tolerance)
    for sweep in range(schedule.max_sweeps + 1):
        reverse_messages = messages.take(active - len(edges.kinds), axis=0)
        cavity_probs = scores_to_probabilities(
            scores.take(senders[active], axis=0) - reverse_messages
        )
        delta = np.log1p(
            cavity_probs * gains.take(kinds[active], axis=0)
        ) - messages.take(active, axis=0)
        unconverged = np.flatnonzero(_row_sums(np.abs(delta)) >= schedule.tolerance)
        active = active[unconverged]
        delta = delta.take(unconverged, axis=0)
        if not len(active) or sweep == schedule.max_sweeps:
            break
        dirty = np.zeros(len(scores), bool)
        dirty[receivers[active]] = True
        if sweep >= _UNDAMPED_SWEEPS:
            dirty[senders[active]], delta = True, (1 - _DAMPING) * delta
        messages[active] += delta
        for entity_type, updates in enumerate(delta.T):
            np.add.at(scores[:, entity_type], receivers[active], updates)
        active = np.flatnonzero(dirty[senders])
    return Beliefs(scores, messages, np.unique(receivers[active]))


def scores_to_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert log-odds to entity type probabilities; the remainder is the outside probability."""
    odds = np.exp(np.minimum(scores, 80))
    return odds / (1 + _row_sums(odds))[:, None]


def _fit_parameters(
    feature_ids: Sequence[np.ndarray],
    graphs: Sequence[Edges],
    labels: Sequence[np.ndarray],
    num_features: int,
    penalty: float,
    epochs: int,
) -> list[np.ndarray]:
    """Fit the feature weights and pairwise potentials with mini-batch Adam."""
    batches = cycle(zip(feature_ids, graphs, labels))
    num_entity_types = labels[0].shape[1]
    penalties = np.full((num_features + _NUM_EDGE_KINDS, num_entity_types), penalty)
    penalties[num_features:] = _PAIRWISE_PENALTY
    penalties[num_features:][_NEUTRAL_EDGES] = _NEUTRAL_PENALTY

    def gradient(params: np.ndarray) -> np.ndarray:
        (features, edges, targets), (weights, pairwise) = next(batches), np.split(
            params, [num_features]
        )
        unary = _scores(features, weights)
        spokes = edges.tails[edges.kinds >= _NEUTRAL_EDGES.stop]
        unary[spokes] -= _SKIP_EDGE_MARGIN * targets[spokes]
        beliefs = propagate_beliefs(unary, edges, pairwise)
        residuals = np.tile(
            scores_to_probabilities(beliefs.scores) - targets, (len(features), 1)
        )
        weight_grad = _sum_by_group(features.ravel(), residuals, num_features)
        weight_grad[-1] = 0
        edge_residuals = (
            beliefs.agreements(edges, pairwise)
            - targets[edges.heads] * targets[edges.tails]
        )
        pairwise_grad = _sum_by_group(edges.kinds, edge_residuals, _NUM_EDGE_KINDS)
        return (
            np.vstack([weight_grad, pairwise_grad]) + penalties / len(graphs) * params
        )

    initial_params = np.zeros_like(penalties)
    return np.split(
        minimize_adam(gradient, initial_params, epochs * len(graphs), rate=0.3),
        [num_features],
    )


def _encode_features(tokens: Tokens, known_features: np.ndarray) -> np.ndarray:
    feature_ids = pc.index_in(
        pa.chunked_array(tokens.features), pa.array(known_features)
    ).fill_null(len(known_features))
    return (
        feature_ids.to_numpy()
        .astype(np.intp)
        .reshape(len(tokens.features), len(tokens.gaps))
    )


def _scores(feature_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = weights.take(feature_ids[0], axis=0)
    for ids in feature_ids[1:]:
        total += weights.take(ids, axis=0)
    return total


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row by adding columns; the rows are too short for an efficient NumPy reduction."""
    return sum(values.T)


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    )
