"""A small network that predicts the class of a masked token from its neighbours on both sides."""

from typing import NamedTuple

import numpy as np

# Windows scored per block. Larger blocks would not fit in the CPU cache.
_BLOCK_SIZE = 1024
# Learning rate multiplier: an embedding occurs in few windows, so its mean gradient is small.
_EMBEDDING_BOOST = 32


class WindowNetwork(NamedTuple):
    """Concatenated context embeddings, one tanh hidden layer, and a softmax over classes.

    ``contexts`` is always a matrix with one row of embedding indices per masked token.
    """

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def initial(
        cls,
        vocab_size: int,
        context_size: int,
        embed_dim: int,
        hidden_dim: int,
        priors: np.ndarray,
        seed: int,
    ) -> "WindowNetwork":
        """Initialise a network that predicts the class ``priors`` for every context."""
        rng = np.random.default_rng(seed)
        fan_in = context_size * embed_dim
        layers = (
            rng.normal(0, 0.5, (vocab_size, embed_dim)),
            rng.normal(0, fan_in**-0.5, (fan_in, hidden_dim)),
            np.zeros(hidden_dim),
            np.zeros((hidden_dim, len(priors))),
            np.log(priors),
        )
        return cls(*(layer.astype(np.float32) for layer in layers))

    def flat(self) -> np.ndarray:
        """Return all weights flattened into one vector."""
        return np.concatenate([layer.ravel() for layer in self])

    def with_weights(self, flat_weights: np.ndarray) -> "WindowNetwork":
        """Return a network of the same shape with a copy of the given weights."""
        chunks = np.split(
            flat_weights.copy(), np.cumsum([layer.size for layer in self])
        )
        return WindowNetwork(
            *(chunk.reshape(layer.shape) for chunk, layer in zip(chunks, self))
        )

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_bias)
        logits = hidden @ self.class_weights
        logits += self.class_bias
        logits -= logits.max(axis=1, keepdims=True)
        return inputs, hidden, logits

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its context."""
        result = np.empty(len(classes))
        for block in (
            slice(i, i + _BLOCK_SIZE) for i in range(0, len(classes), _BLOCK_SIZE)
        ):
            logits = self._forward(contexts[block])[2]
            target_logits = logits[np.arange(len(logits)), classes[block]]
            result[block] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
        return result

    def descend(self, contexts: np.ndarray, classes: np.ndarray, rate: float) -> None:
        """Take one gradient descent step on the mean negative log-likelihood, in place."""
        inputs, hidden, logits = self._forward(contexts)
        logit_grad = np.exp(logits, out=logits)
        logit_grad *= rate / len(classes) / logit_grad.sum(axis=1, keepdims=True)
        logit_grad[np.arange(len(classes)), classes] -= rate / len(classes)
        hidden_grad = (logit_grad @ self.class_weights.T) * (1 - hidden * hidden)
        input_grad = hidden_grad @ self.hidden_weights.T

        embed_dim = self.embeddings.shape[1]
        indices = contexts.reshape(-1, 1).astype(np.intp) * embed_dim + np.arange(
            embed_dim
        )
        np.add.at(
            self.embeddings.ravel(),
            indices.ravel(),
            -_EMBEDDING_BOOST * input_grad.ravel(),
        )
        updates = (
            inputs.T @ hidden_grad,
            hidden_grad.sum(0),
            hidden.T @ logit_grad,
            logit_grad.sum(0),
        )
        for layer, update in zip(self[1:], updates):
            layer -= update
