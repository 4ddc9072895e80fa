"""Multinomial logistic regression on sparse binary features, for a few thousand examples."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, product

import numpy as np

_FOLDS = 3
_STEPS = 80
_LEARNING_RATE = 0.5
_REGULARISATION = 1e-4

#: The active feature indices of each example.
Examples = Sequence[np.ndarray]


@dataclass(frozen=True)
class Classifier:
    """A linear classifier with ``weights`` of shape (features, classes) and a per-class ``bias``."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, examples: Examples) -> list[np.ndarray]:
        """Return the per-class logits for each example."""
        return [self.weights[example].sum(axis=0) + self.bias for example in examples]


def fit(
    examples: Examples, labels: np.ndarray, n_features: int, n_classes: int
) -> Classifier:
    """Fit a classifier by minimising L2-regularised cross-entropy with AdaGrad."""
    feature_indices = np.concatenate(
        [np.append(example, n_features) for example in examples]
    )
    example_indices = np.repeat(
        np.arange(len(examples)), [len(example) + 1 for example in examples]
    )
    targets = np.eye(n_classes)[:, labels]
    weights = np.zeros((n_classes, n_features + 1))
    squared_gradient_sum = np.full_like(weights, 1e-10)
    for _ in range(_STEPS):
        logits = np.array(
            [np.bincount(example_indices, row.take(feature_indices)) for row in weights]
        )
        errors = np.exp(_log_softmax(logits)) - targets
        loss_gradient = np.array(
            [np.bincount(feature_indices, row.take(example_indices)) for row in errors]
        )
        gradient = loss_gradient / len(examples) + _REGULARISATION * weights
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return Classifier(weights[:, :-1].T, weights[:, -1])


def fit_calibrated(
    examples: Examples,
    labels: np.ndarray,
    groups: Sequence[int | None],
    n_features: int,
    n_classes: int,
) -> Classifier:
    """Like :func:`fit`, but calibrated with temperature scaling and a bias shift for class 0.

    Both are chosen by grouped cross-validation. Examples in the same group are held out together,
    and examples without a group are never held out.
    """
    folds = np.array([-1 if group is None else group % _FOLDS for group in groups])
    held_out_logits, held_out_labels = [], []
    for is_held_out in (folds == fold for fold in range(_FOLDS)):
        fold_model = fit(
            list(compress(examples, ~is_held_out)),
            labels[~is_held_out],
            n_features,
            n_classes,
        )
        held_out_logits += fold_model.logits(list(compress(examples, is_held_out)))
        held_out_labels += labels[is_held_out].tolist()
    logits = np.array(held_out_logits).T
    first_class_mask = np.eye(n_classes)[0]

    def loss(params: tuple[float, float]) -> float:
        temperature, shift = params
        log_probs = _log_softmax(
            logits / temperature + shift * first_class_mask[:, None]
        )
        return -log_probs[held_out_labels, np.arange(len(held_out_labels))].mean()

    temperature, shift = min(
        product(np.geomspace(0.5, 4, 13), np.linspace(-3, 3, 13)), key=loss
    )
    model = fit(examples, labels, n_features, n_classes)
    return Classifier(
        model.weights / temperature, model.bias / temperature + shift * first_class_mask
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))
