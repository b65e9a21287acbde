"""A small neural network that predicts a masked token's class from its context window.

The context embeddings are concatenated and passed through one tanh layer and a softmax. All
parameters are views of one flat vector, which makes model replicas easy to broadcast and average.
"""

from dataclasses import dataclass
from math import prod

import numpy as np

# A low learning rate keeps replicas close enough for parameter averaging.
_LEARNING_RATE = 0.03
# Adagrad's initial sum of squared gradients, so a gradient seen once can't cause a full-size step.
_INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. The context window covers `reach` tokens on each side.

    `n_endings` of the embeddings and of the classes are reserved for buckets of rare words.
    """

    reach: int = 2
    n_embeddings: int = 4096
    embedding_size: int = 8
    hidden_size: int = 32
    n_classes: int = 96
    n_endings: int = 80

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the shapes of the embeddings and the hidden and output weights and biases."""
        return [
            (self.n_embeddings, self.embedding_size),
            (self.hidden_size, 2 * self.reach * self.embedding_size),
            (self.hidden_size, 1),
            (self.n_classes, self.hidden_size),
            (self.n_classes, 1),
        ]

    def layers(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split the flat parameter `vector` into views matching `shapes()`."""
        ends = np.cumsum([prod(shape) for shape in self.shapes()])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(vector, ends), self.shapes())
        ]

    def untrained(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict `class_priors` regardless of context."""
        vector = np.zeros(sum(map(prod, self.shapes())), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self.layers(vector)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log(class_priors)
        return vector


class WindowNetwork:
    """A model replica with its own copy of `parameters`.

    Each row of `contexts` holds the embedding indices of one masked token's context window.
    """

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self.parameters = parameters.copy()
        self._layers = architecture.layers(self.parameters)
        self._squares = np.full_like(parameters, _INITIAL_ACCUMULATOR)

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each label given its context."""
        _, _, logits = self._forward(contexts)
        label_logits = logits[labels, np.arange(len(labels))]
        return label_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood for each parameter."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers
        inputs, hidden, logits = self._forward(contexts)
        logit_grads = np.exp(logits, out=logits)
        logit_grads /= logit_grads.sum(axis=0)
        logit_grads[labels, np.arange(len(labels))] -= 1

        hidden_grads = (output_weights.T @ logit_grads) * (1 - hidden * hidden)
        input_grads = (hidden_grads.T @ hidden_weights).reshape(contexts.size, -1)
        columns = [
            np.bincount(contexts.ravel(), grad, len(embeddings))
            for grad in input_grads.T
        ]
        layer_grads = [
            np.stack(columns, axis=1),
            hidden_grads @ inputs,
            hidden_grads.sum(axis=1),
            logit_grads @ hidden.T,
            logit_grads.sum(axis=1),
        ]
        return np.concatenate(layer_grads, axis=None, dtype=self.parameters.dtype)

    def learn(self, contexts: np.ndarray, labels: np.ndarray) -> None:
        """Apply one Adagrad update."""
        gradient = self.gradient(contexts, labels)
        self._squares += gradient * gradient
        self.parameters -= _LEARNING_RATE * gradient / np.sqrt(self._squares)

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass with one column per token, as NumPy reduces long rows faster."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers
        )
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(hidden_weights @ inputs.T + hidden_bias)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits
