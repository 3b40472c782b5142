"""Machine learning models trained on the link graph."""
