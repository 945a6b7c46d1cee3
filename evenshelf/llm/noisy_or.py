"""Noisy-OR model that learns sentence toxicity scores from document-level labels.

A document is toxic if any of its sentences is. A sentence's probability is the sigmoid of a bias
plus the weights of its cues. Weights are non-negative, so benign words cannot offset an insult.
Noisy-OR attributes each toxic label to the document's highest-scoring sentences, which reduces the
weight of words that merely co-occur with them.
"""

from typing import NamedTuple

import numpy as np

PRIOR_BIAS = -10.0
L1_PENALTY = 0.1
L2_PENALTY = 0.0005
N_STEPS = 300

_BIAS_PENALTY = 1.0
_LEARNING_RATE = 0.5
_MOMENTUM, _VARIANCE_DECAY = 0.8, 0.9


class LabelledBags(NamedTuple):
    """Sparse representation of labelled documents. Only sentences containing a cue are indexed."""

    is_toxic: np.ndarray
    importance: np.ndarray
    n_plain_sentences: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_hit: np.ndarray
    cue_of_hit: np.ndarray


def logits_to_hazards(logits: np.ndarray) -> np.ndarray:
    """Convert logits to hazards, ``-ln(1 - p)``, which are additive across a document's sentences."""
    return np.logaddexp(0, logits)


def hazards_to_probabilities(hazards: np.ndarray) -> np.ndarray:
    """Convert summed hazards to the probability that at least one sentence is toxic."""
    return 0.0 - np.expm1(-hazards)


def fit_weights(bags: LabelledBags, n_cues: int) -> tuple[np.ndarray, float]:
    """Return the cue weights and bias that maximise the penalised likelihood, using projected Adam."""
    parameters = np.append(np.zeros(n_cues), PRIOR_BIAS)
    first_moment = np.zeros(n_cues + 1)
    second_moment = np.zeros(n_cues + 1)
    for step in range(1, N_STEPS + 1):
        gradient = compute_gradient(bags, parameters[:-1], parameters[-1])
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _VARIANCE_DECAY) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _VARIANCE_DECAY**step)) + L1_PENALTY
        parameters -= (
            _LEARNING_RATE
            * (1 - step / N_STEPS)
            * first_moment
            / (1 - _MOMENTUM**step)
            / denominator
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def compute_gradient(
    bags: LabelledBags, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Return the gradient of the penalised negative log likelihood: weights first, bias last."""
    n_documents = len(bags.is_toxic)
    n_sentences = len(bags.document_of_sentence)
    logits = bias + np.bincount(
        bags.sentence_of_hit, weights[bags.cue_of_hit], n_sentences
    )
    hazards = logits_to_hazards(logits)
    doc_hazards = bags.n_plain_sentences * logits_to_hazards(bias)
    doc_hazards += np.bincount(bags.document_of_sentence, hazards, n_documents)

    grad_doc_hazards = bags.importance * np.where(
        bags.is_toxic, -np.exp(-doc_hazards) / hazards_to_probabilities(doc_hazards), 1
    )
    grad_logits = grad_doc_hazards[
        bags.document_of_sentence
    ] * hazards_to_probabilities(hazards)
    grad_weights = np.bincount(
        bags.cue_of_hit, grad_logits[bags.sentence_of_hit], len(weights)
    )
    grad_bias = (
        grad_logits.sum()
        + grad_doc_hazards
        @ bags.n_plain_sentences
        * hazards_to_probabilities(logits_to_hazards(bias))
    )
    return np.append(
        grad_weights + L1_PENALTY + L2_PENALTY * weights,
        grad_bias + _BIAS_PENALTY * (bias - PRIOR_BIAS),
    )
