"""Models that produce estimates and suggestions from the store. Predictions are never written back to it."""
