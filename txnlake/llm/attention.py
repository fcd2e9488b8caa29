"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels are given per bag, not per instance. The model embeds each instance, pools the embeddings
into an attention-weighted mean, and classifies the pooled embedding.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from txnlake.llm.batches import run_offsets, positions_within_runs

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_BATCH = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.001


class Bags(NamedTuple):
    """A batch of bags: one feature row per instance, and the size of each bag (at least 1)."""

    instances: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        sizes = self.sizes[indices]
        rows = np.repeat(
            run_offsets(self.sizes)[indices], sizes
        ) + positions_within_runs(sizes)
        return Bags(self.instances[rows], sizes)


class _Activations(NamedTuple):
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention network, with ``weights`` keyed by parameter name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, n_features: int, seed: int = 0) -> "GatedAttention":
        """Initialise a network that scores every bag as 0.5."""
        randn = np.random.default_rng(seed).standard_normal
        shapes = {
            "embed": (n_features, _HIDDEN),
            "content": (_HIDDEN, _ATTENTION),
            "gate": (_HIDDEN, _ATTENTION),
            "attend": (_ATTENTION,),
        }
        weights = {
            name: randn(shape) / np.sqrt(shape[0]) for name, shape in shapes.items()
        }
        zero_init_sizes = {
            "embed_bias": _HIDDEN,
            "classify": _HIDDEN,
            "classify_bias": 1,
        }
        return cls(
            weights | {name: np.zeros(size) for name, size in zero_init_sizes.items()}
        )

    def predict(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight."""
        activations = self._forward(bags)
        return activations.scores, activations.attention

    def fitted(
        self, bags: Bags, labels: np.ndarray, steps: int, seed: int = 0
    ) -> "GatedAttention":
        """Return a copy trained with mini-batch Adam, decaying the learning rate to zero."""
        network = GatedAttention(
            {name: value.copy() for name, value in self.weights.items()}
        )
        moment1 = dict.fromkeys(self.weights, 0.0)
        moment2 = dict.fromkeys(self.weights, 0.0)
        rng = np.random.default_rng(seed)
        for step in range(1, steps + 1):
            batch = rng.integers(len(labels), size=_BAGS_PER_BATCH)
            lr = (
                _LEARNING_RATE
                * (1 - step / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, grad in network.gradients(
                bags.take(batch), labels[batch]
            ).items():
                grad = grad + _WEIGHT_DECAY * network.weights[name]
                moment1[name] = 0.9 * moment1[name] + 0.1 * grad
                moment2[name] = 0.99 * moment2[name] + 0.01 * grad**2
                network.weights[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return network

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each weight."""
        weights = self.weights
        hidden, content, gate, attention, pooled, scores = self._forward(bags)
        errors = (scores - labels) / len(labels)
        deltas = np.repeat(errors, bags.sizes) * attention
        d_logit = deltas * (
            (hidden - np.repeat(pooled, bags.sizes, axis=0)) @ weights["classify"]
        )
        d_gated = np.outer(d_logit, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = np.outer(deltas, weights["classify"])
        d_hidden += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_embedded = d_hidden * (hidden > 0)
        return {
            "embed": bags.instances.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attend": (content * gate).T @ d_logit,
            "classify": pooled.T @ errors,
            "classify_bias": errors.sum(keepdims=True),
        }

    def _forward(self, bags: Bags) -> _Activations:
        weights = self.weights
        starts = run_offsets(bags.sizes)[:-1]
        hidden = np.maximum(
            bags.instances @ weights["embed"] + weights["embed_bias"], 0
        )
        content = np.tanh(hidden @ weights["content"])
        gate = _sigmoid(hidden @ weights["gate"])
        logits = (content * gate) @ weights["attend"]
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), bags.sizes)
        )
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), bags.sizes
        )
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        scores = _sigmoid(pooled @ weights["classify"] + weights["classify_bias"])
        return _Activations(hidden, content, gate, attention, pooled, scores)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
