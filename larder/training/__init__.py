"""Distributed gradient boosting, cross-validation and hyperparameter search."""
