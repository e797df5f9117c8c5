"""Task-local hashed maximum-entropy model with a class-factored softmax.

See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for
Training Large Scale Neural Network Language Models" (2011). An *output* is predicted hierarchically
as a class, a subclass and an index within the subclass, each by a softmax over WIDTH choices. Each
history feature is hashed together with the class path so far to select one row of weights.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np

from streetledger.llm import arrays

WIDTH = 16
BATCH_TOKENS = 512

# Scale of the per-row learning rate decay, in number of updates.
_PATIENCE = 16

# Clipping logits to this magnitude makes float32 exp safe without subtracting the maximum.
_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters for a model with WIDTH ** `levels` outputs and 2 ** `hash_bits` weight rows.

    Each feature is a tuple of token lags. The defaults are the bigram, the trigram and two
    skip bigrams.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    levels: int = 3
    hash_bits: int = 18
    learning_rate: float = 0.2

    @property
    def outputs(self) -> int:
        """The number of softmax outputs."""
        return WIDTH**self.levels

    def histories(self, outputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return history hashes of shape (features, tokens) for texts with the given `lengths`."""
        positions = arrays.concat_ranges(0, lengths)
        lagged = {}
        for lag in {lag for feature in self.features for lag in feature}:
            lagged[lag] = np.roll(outputs, lag).astype(np.uint64)
            lagged[lag][positions < lag] = self.outputs
        hashes = np.empty((len(self.features), len(outputs)), np.uint32)
        for feature_idx, feature in enumerate(self.features):
            seed = np.full(len(outputs), feature_idx + 1, np.uint64)
            combined = reduce(arrays.chain, (lagged[lag] for lag in feature), seed)
            hashes[feature_idx] = combined * arrays.GOLDEN_GAMMA >> 32
        return hashes


class MaxEnt:
    """A model of P(output | history). With zero `weights`, it is proportional to `masses`."""

    def __init__(self, config: ModelConfig, masses: np.ndarray, weights: np.ndarray):
        self._design, self.weights = config, weights
        self._log_shares = np.log(np.maximum(masses / max(masses.sum(), 1), 1e-30))
        # Softmax nodes are numbered in level order, with priors given by their children's masses.
        child_masses = [
            masses.reshape(WIDTH**level, WIDTH, -1).sum(axis=2)
            for level in range(config.levels)
        ]
        priors = np.concatenate(child_masses) + 1e-9
        self._priors = (priors / priors.sum(axis=1, keepdims=True)).astype(np.float32)
        strides = WIDTH ** np.arange(config.levels)[::-1, None]
        level_offsets = arrays.lengths_to_offsets([*map(len, child_masses)])[:-1, None]
        self._softmaxes = (
            level_offsets + np.arange(config.outputs) // strides // WIDTH
        ).T.copy()
        self._choices = (np.arange(config.outputs) // strides % WIDTH).T.copy()
        self._salts = arrays.mix64(
            np.arange(1, len(priors) + 1, dtype=np.uint64)
        ).astype(np.uint32)
        self._uses = np.zeros(len(weights), np.float32)

    def gains(self, histories: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Return ln(P(output | history) / P(output)) for each token."""
        gains = -self._log_shares[outputs]
        for start in range(0, len(outputs), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            _, scores, totals, targets = self._predict(
                histories[:, batch], outputs[batch]
            )
            log_probs = np.log(scores.ravel()[targets]) - np.log(totals)
            gains[batch] += log_probs.reshape(-1, self._design.levels) @ np.ones(
                self._design.levels
            )
        return gains

    def learn(self, histories: np.ndarray, outputs: np.ndarray) -> None:
        """Take one gradient step per token, decaying each row's learning rate as it is updated.

        Updates in a batch are applied together. If several target the same row, the last write
        wins, as in lock-free SGD (Niu et al., "Hogwild!", 2011). This also keeps hot rows stable.
        """
        order = np.random.default_rng(len(outputs)).permutation(len(outputs))
        row_dtype = np.dtype((np.void, self.weights.strides[0]))
        # Higher-order features are sparser and less reliable, so use a lower learning rate.
        lr_scale = np.float32(
            [[max(len(feature), 1) ** -3] for feature in self._design.features]
        )
        for start in range(0, len(outputs), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            rows, scores, totals, targets = self._predict(
                histories.take(batch, 1), outputs[batch]
            )
            gradients = scores / -totals[:, None]
            gradients.ravel()[targets] += 1
            update_counts = self._uses.take(rows) + 1
            self._uses.put(rows, update_counts)
            rates = (
                self._design.learning_rate
                * lr_scale
                / np.sqrt(1 + update_counts / _PATIENCE)
            )
            new_weights = np.einsum("ft,tc->ftc", rates, gradients)
            new_weights += self.weights.take(rows, axis=0)
            self.weights.view(row_dtype).put(rows, new_weights.view(row_dtype))

    def _predict(
        self, histories: np.ndarray, outputs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass for each token and level.

        Return the weight row indices, the unnormalised probabilities, their sums and the flat
        indices of the target classes.
        """
        nodes = self._softmaxes.take(outputs, axis=0).ravel()
        hashes = np.repeat(histories, self._design.levels, axis=1) ^ self._salts[nodes]
        rows = (hashes * np.uint32(0x9E3779B1) >> 32 - self._design.hash_bits).astype(
            np.intp
        )
        scores = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            scores += self.weights.take(feature_rows, axis=0)
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        scores *= self._priors.take(nodes, axis=0)
        targets = (
            np.arange(len(scores)) * WIDTH + self._choices.take(outputs, axis=0).ravel()
        )
        return rows, scores, np.einsum("ij->i", scores), targets
