"""A factorisation machine over sparse features (Rendle, "Factorization Machines", 2010)."""

from dataclasses import dataclass

import numpy as np

from streetledger.llm import arrays

BATCH_ROWS = 64


@dataclass(frozen=True)
class SparseRows:
    """A sparse COO matrix of `count` rows, with `values` at unique (`rows`, `features`) indices."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values` by row, given one value per stored entry."""
        return np.bincount(self.rows, entry_values, self.count)


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a linear weight and a latent vector (a column of `factors`) per feature.

    Each pairwise interaction is weighted by the inner product of the two latent vectors.
    """

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, inputs: SparseRows) -> np.ndarray:
        """Return the logistic sigmoid of each row's margin."""
        return (1 + np.tanh(self.margins(inputs) / 2)) / 2

    def margins(self, inputs: SparseRows) -> np.ndarray:
        """Sum each row's linear and pairwise terms, in time linear in its number of features.

        The pairwise sum is computed as (square of the sum - sum of the squares) / 2.
        """
        margins = inputs.sums(self.weights[inputs.features] * inputs.values)
        sum_of_squares = np.zeros(len(inputs.values))
        for factor in self.factors:
            terms = factor[inputs.features] * inputs.values
            margins += inputs.sums(terms) ** 2 / 2
            sum_of_squares += terms**2
        return margins - inputs.sums(sum_of_squares) / 2


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for AdaGrad on log loss, run for `epochs` epochs and at least `min_batches`."""

    rank: int = 4
    epochs: int = 3
    min_batches: int = 200
    learning_rate: float = 0.1
    penalty: float = 0.02
    seed: int = 0

    def fit(
        self,
        lengths: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
        num_features: int,
    ) -> FactorisationMachine:
        """Fit a model on flattened sparse examples. With no examples, it always predicts 0.5."""
        rng = np.random.default_rng(self.seed)
        parameters = np.zeros((1 + self.rank, num_features))
        seen_features = np.flatnonzero(np.bincount(features, minlength=num_features))
        parameters[1:, seen_features] = rng.normal(
            0, 0.01, (self.rank, len(seen_features))
        )
        model = FactorisationMachine(parameters[0], parameters[1:])
        if not len(labels):
            return model

        # A non-zero initial accumulator damps the few updates that a rare word receives.
        accumulators = np.full_like(parameters, 0.1)
        offsets = arrays.lengths_to_offsets(lengths)
        epochs = max(self.epochs, -(-self.min_batches * BATCH_ROWS // len(labels)))
        shuffled_indices = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(epochs)]
        )
        for batch in np.split(
            shuffled_indices, range(BATCH_ROWS, len(shuffled_indices), BATCH_ROWS)
        ):
            entry_indices = arrays.concat_ranges(offsets[batch], lengths[batch])
            row_ids = arrays.lengths_to_segment_ids(lengths[batch])
            inputs = SparseRows(
                len(batch),
                row_ids,
                features[entry_indices].astype(np.intp),
                values[entry_indices],
            )
            errors = (model.probabilities(inputs) - labels[batch])[
                row_ids
            ] * inputs.values
            for index, (parameter, accumulator) in enumerate(
                zip(parameters, accumulators, strict=True)
            ):
                terms = parameter[inputs.features] * inputs.values
                interaction_sums = inputs.sums(terms)[row_ids] - terms if index else 1
                entry_gradients = errors * interaction_sums + self.penalty * terms
                gradient = np.bincount(inputs.features, entry_gradients, num_features)
                accumulator += gradient**2
                parameter -= self.learning_rate * gradient / np.sqrt(accumulator)
        return model
