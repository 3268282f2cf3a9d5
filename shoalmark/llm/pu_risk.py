"""Positive-unlabelled (PU) risk gradients for a linear model, and gradient descent on a single shard."""

from collections.abc import Callable

import numpy as np

STEPS = 300
BATCH_ROWS = 1024
LEARNING_RATE = 0.2

# Maps the margins of positive and unlabelled rows to the gradient of a risk with respect to each margin.
GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def ranking_slopes(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the positive-vs-unlabelled logistic risk, which ranks rows correctly without a prior."""
    return -sigmoid(-positive) / len(positive), sigmoid(unlabelled) / len(unlabelled)


def non_negative_slopes(
    prior: float, positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the non-negative PU risk with sigmoid loss (Kiryo, Niu, du Plessis and Sugiyama, 2017).

    The negative-class loss is estimated as the loss on unlabelled rows minus ``prior`` times the loss on positive rows.
    A true loss cannot be negative, so a negative estimate indicates overfitting and the step increases it instead.
    """
    positive_probs = sigmoid(positive)
    unlabelled_probs = sigmoid(unlabelled)
    positive_grad = prior * positive_probs * (1 - positive_probs) / len(positive)
    unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled)
    if unlabelled_probs.mean() < prior * positive_probs.mean():
        return positive_grad, -unlabelled_grad
    return -2 * positive_grad, unlabelled_grad


def minimize_risk(
    gradient_fn: GradientFn,
    weights: np.ndarray,
    penalties: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Minimise a risk with per-weight L2 penalties, using mini-batch Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        batches = [
            (
                rows
                if len(rows) <= BATCH_ROWS
                else rows[rng.integers(len(rows), size=BATCH_ROWS)]
            )
            for rows in (positive, unlabelled)
        ]
        margin_grads = gradient_fn(*(rows @ weights for rows in batches))
        gradient = penalties * weights + sum(
            grad @ rows for grad, rows in zip(margin_grads, batches)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / (STEPS + 1)) * direction
    return weights


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from ranking score histograms (Garg et al., 2021).

    Above a score that no negative row reaches, the unlabelled fraction equals the prior times the positive fraction.
    The cutoff with the lowest upper bound on that ratio is used. One standard error is subtracted because an
    overestimated prior leaves negative rows with no loss, whereas a slight underestimate changes no predictions.
    """
    n_positive = positive_counts.sum()
    n_unlabelled = unlabelled_counts.sum()
    positive = positive_counts[::-1].cumsum() / n_positive
    unlabelled = unlabelled_counts[::-1].cumsum() / n_unlabelled
    positive, unlabelled = positive[positive > 0], unlabelled[positive > 0]
    std_error = 0.5 * np.sqrt(1 / n_positive + 1 / n_unlabelled)
    cutoff = np.argmin((unlabelled + 3 * std_error) / positive)
    return float(
        np.clip((unlabelled[cutoff] - std_error) / positive[cutoff], 0.01, 0.99)
    )
