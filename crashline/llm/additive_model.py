"""A generalised additive model with pairwise interactions for binary classification (labels 0 and 1).

Based on Lou et al. (2013), "Accurate intelligible models with pairwise interactions". The log odds are a sum of
lookup tables, one per feature and one per selected feature pair. Cyclic gradient boosting updates each table in turn
with a depth-two tree that is fitted on the table's cells and scaled by the learning rate.
"""

import json
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

_VALIDATION_STRIDE = 7


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    learning_rate: float = 0.05
    leaf_penalty: float = 2.0
    most_rounds: int = 300
    # Stop early when the mean validation loss improves by less than `tolerance` over this many rounds.
    patience: int = 10
    tolerance: float = 1e-4


@dataclass
class Term:
    """A log-odds lookup table over one or two binned features. A value equal to a bin edge goes in the lower bin."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def empty(
        cls, features: tuple[int, ...], edges_by_feature: list[np.ndarray]
    ) -> "Term":
        edges = [edges_by_feature[feature] for feature in features]
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def sums(self, cell_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(cell_ids, values, self.table.size).reshape(self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.take(term.cells(rows)) for term in self.terms),
            np.full(len(rows), self.intercept),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(rows))

    def to_json(self) -> str:
        terms = [vars(term) for term in self.terms]
        return json.dumps(
            {"intercept": self.intercept, "terms": terms}, default=np.ndarray.tolist
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        payload = json.loads(text)
        terms = [
            Term(
                tuple(term["features"]),
                [np.array(edges) for edges in term["edges"]],
                np.array(term["table"]),
            )
            for term in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects, then the pairs that best explain the residuals. With a single class, fit only the intercept."""
    num_positives = labels.sum()
    model = AdditiveModel(
        float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), []
    )
    if num_positives in (0, len(labels)):
        return model
    edges = _quantile_edges(rows, config.bins)
    _boost(
        model,
        [Term.empty((feature,), edges) for feature in range(rows.shape[1])],
        rows,
        labels,
        config,
    )

    derivatives, edges = _gradient_and_hessian(
        model.log_odds(rows), labels
    ), _quantile_edges(rows, config.pair_bins)

    def score_pair(pair: Term) -> float:
        cell_ids = pair.cells(rows)
        return _find_best_split(
            *(pair.sums(cell_ids, values) for values in derivatives),
            config.leaf_penalty
        )[0]

    pairs = sorted(
        (Term.empty(pair, edges) for pair in combinations(range(rows.shape[1]), 2)),
        key=score_pair,
        reverse=True,
    )
    _boost(model, pairs[: config.pairs], rows, labels, config)
    return model


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig,
) -> None:
    log_odds, cell_ids_by_term = model.log_odds(rows), [
        term.cells(rows) for term in terms
    ]
    train_mask = np.arange(1, len(rows) + 1) % _VALIDATION_STRIDE > 0
    validation_mask = train_mask if train_mask.all() else ~train_mask
    losses = []
    for _ in range(config.most_rounds):
        for term, cell_ids in zip(terms, cell_ids_by_term, strict=True):
            gradient, hessian = (
                term.sums(cell_ids, values * train_mask)
                for values in _gradient_and_hessian(log_odds, labels)
            )
            step = config.learning_rate * _fit_tree(
                gradient, hessian, config.leaf_penalty
            )
            term.table += step
            log_odds += step.take(cell_ids)
        losses.append(
            np.mean(
                np.logaddexp(0, log_odds) - labels * log_odds, where=validation_mask
            )
        )
        if (
            len(losses) > config.patience
            and losses[-1 - config.patience] - losses[-1] < config.tolerance
        ):
            break
    model.terms += terms


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, penalty: float, depth: int = 2
) -> np.ndarray:
    """Return the Newton step of each cell's leaf. A split covers all axes at once, so a pair's tree splits once."""
    steps = np.full(gradient.shape, gradient.sum() / (hessian.sum() + penalty))
    if depth > 0 and min(gradient.shape) > 1:
        gain, split_indices = _find_best_split(gradient, hessian, penalty)
        for region in (
            product(*((slice(i), slice(i, None)) for i in split_indices))
            if gain > 0
            else ()
        ):
            steps[region] = _fit_tree(
                gradient[region], hessian[region], penalty, depth - gradient.ndim
            )
    return steps


def _find_best_split(
    gradient: np.ndarray, hessian: np.ndarray, penalty: float
) -> tuple[float, list[int]]:
    """Return the gain and indices of the best two-way (1D) or four-way (2D) split, using cumulative sums."""
    regions = [np.stack([gradient, hessian])]
    for axis in range(1, gradient.ndim + 1):
        prefix_sums = [np.split(region.cumsum(axis), [-1], axis) for region in regions]
        regions = [side for left, total in prefix_sums for side in (left, total - left)]
    scores = sum(region[0] ** 2 / (region[1] + penalty) for region in regions)
    parent_score = gradient.sum() ** 2 / (hessian.sum() + penalty)
    return scores.max() - parent_score, [
        index + 1 for index in np.unravel_index(scores.argmax(), scores.shape)
    ]


def _quantile_edges(rows: np.ndarray, num_bins: int) -> list[np.ndarray]:
    return [
        np.unique(np.quantile(values, np.arange(1, num_bins) / num_bins))
        for values in rows.T
    ]


def _gradient_and_hessian(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log likelihood."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
