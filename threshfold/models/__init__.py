"""Model training, selection, inference and explainability."""
