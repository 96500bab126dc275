"""Classifiers that share one scaler."""

from collections.abc import Mapping
from dataclasses import dataclass

from wearwatch.models.network import Network
from wearwatch.models.scaler import Scaler
from wearwatch.models.trees import TreeEnsemble

Model = TreeEnsemble | Network

TREE_MODELS = ("tree", "forest", "boosted")
NETWORK_MODELS = ("logistic", "mlp")
MAIN_MODELS = ("logistic", *TREE_MODELS)


@dataclass(frozen=True)
class ModelSet:
    """Models keyed by name, with the shared scaler that defines their features and feature order."""

    scaler: Scaler
    models: Mapping[str, Model]

    def __getitem__(self, name: str) -> Model:
        return self.models[name]
