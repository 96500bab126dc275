"""Fitted scalers, tree ensembles and neural networks as plain arrays, independent of how they were trained."""
