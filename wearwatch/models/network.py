"""A feed-forward network for inference. Logistic regression is the special case with no hidden layers."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

from wearwatch.functions.batches import sigmoid


@dataclass(frozen=True, eq=False)
class Network:
    """Layers of (weights, biases), with one weight row per neuron: ReLU hidden layers, then a single sigmoid output."""

    layers: Sequence[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_table(cls, table: pa.Table) -> "Network":
        """Build a network from one model's rows of a `network_weights` table."""
        rows = table.sort_by(
            [("layer_no", "ascending"), ("neuron_no", "ascending")]
        ).to_pylist()
        layers = []
        for _, layer in groupby(rows, key=lambda row: row["layer_no"]):
            weights, biases = zip(
                *((neuron["weights"], neuron["bias"]) for neuron in layer)
            )
            layers.append((np.array(weights), np.array(biases)))
        return cls(layers)

    def to_table(self, name: str) -> pa.Table:
        """Convert the network to rows of a `network_weights` table."""
        return pa.Table.from_pylist(
            [
                {
                    "model": name,
                    "layer_no": layer,
                    "neuron_no": neuron,
                    "bias": float(bias),
                    "weights": row.tolist(),
                }
                for layer, (weights, biases) in enumerate(self.layers)
                for neuron, (row, bias) in enumerate(zip(weights, biases))
            ]
        )

    def accepts(self, feature_count: int) -> bool:
        """Return whether the first layer expects `feature_count` inputs."""
        weights, _ = self.layers[0]
        return weights.shape[1] == feature_count

    def output(self, scaled: np.ndarray) -> np.ndarray:
        """Return the log-odds of failure for a matrix of shape (features, rows)."""
        activations = scaled
        for weights, biases in self.layers[:-1]:
            activations = weights @ activations
            activations += biases[:, None]
            np.maximum(activations, np.zeros_like(activations[0]), out=activations)
        weights, biases = self.layers[-1]
        return weights[0] @ activations + biases[0]

    def probability(self, scaled: np.ndarray) -> np.ndarray:
        """Return the failure probability for a matrix of shape (features, rows)."""
        return sigmoid(self.output(scaled))
