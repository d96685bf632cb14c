"""Noisy-OR multiple-instance learning: fit a logistic instance model from bag-level labels.

A bag is positive if any instance is: P = 1 - prod(1 - sigmoid(z)) = 1 - exp(-hazard), where
hazard = sum(softplus(z)). An instance's logit z is a bias plus the weights of its cues (features).
"""

from dataclasses import dataclass

import numpy as np

STEPS = 400
LEARNING_RATE = 0.3
# Approximate log-likelihood gain required for a cue to keep a nonzero weight.
SPARSITY_PENALTY = 0.5

# The initial cue weight, and the fraction of positives explained by the initial bias alone.
_INITIAL_WEIGHT = 1.0
_INITIAL_LEAK = 0.05
# Decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.9


@dataclass(frozen=True)
class Bags:
    """Labelled bags. Instances without cues are identical, so only their count is stored."""

    labels: np.ndarray
    importance: np.ndarray
    plain_instances: np.ndarray
    bag_of_instance: np.ndarray
    instance_of_hit: np.ndarray
    cue_of_hit: np.ndarray


def hazard(logits: np.ndarray) -> np.ndarray:
    """Return -log(1 - sigmoid(logits)). Hazards are additive across the instances of a bag."""
    return np.logaddexp(0, logits)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert instance or bag hazards to positive-class probabilities."""
    return -np.expm1(-hazards)


def fit_noisy_or(bags: Bags, num_cues: int) -> tuple[np.ndarray, float]:
    """Fit the cue weights and bias by maximizing the penalised likelihood with projected Adam.

    Weights are non-negative, so benign words cannot offset toxic ones. The concave penalty favours
    a few cues that explain many bags over cues that each explain only a few.
    """
    if not bags.labels.any():
        return np.zeros(num_cues), -np.inf
    num_instances = bags.plain_instances.sum() + len(bags.bag_of_instance)
    initial_bias = np.log(_INITIAL_LEAK * bags.labels.sum() / num_instances)
    params = np.append(np.full(num_cues, _INITIAL_WEIGHT), initial_bias)
    first_moment, second_moment = np.zeros((2, num_cues + 1))
    for step in range(STEPS):
        gradient = _gradient(bags, params[:-1], params[-1])
        first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
        second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
        params -= (
            LEARNING_RATE
            * (1 - step / STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1)
        )
        params[:-1] = params[:-1].clip(min=0)
    return params[:-1], float(params[-1])


def _gradient(bags: Bags, weights: np.ndarray, bias: float) -> np.ndarray:
    """Return the gradient of the penalised negative log-likelihood: weights first, then bias."""
    weight_sums = np.bincount(bags.instance_of_hit, weights[bags.cue_of_hit])
    hazards = hazard(bias + weight_sums)
    baseline_hazards = bags.plain_instances * hazard(bias)
    bag_hazards = baseline_hazards + np.bincount(
        bags.bag_of_instance, hazards, len(baseline_hazards)
    )

    bag_grad = bags.importance * (
        1 - bags.labels / hazard_to_probability(bag_hazards).clip(min=1e-300)
    )
    logit_grad = bag_grad[bags.bag_of_instance] * hazard_to_probability(hazards)
    weight_grad = np.bincount(
        bags.cue_of_hit, logit_grad[bags.instance_of_hit], len(weights)
    )
    bias_grad = logit_grad.sum() + (
        bag_grad * bags.plain_instances
    ).sum() * hazard_to_probability(hazard(bias))
    return np.append(weight_grad + SPARSITY_PENALTY / (1 + weights), bias_grad)
