"""Fitted tree ensembles: representation, persistence, scoring and explainability."""
