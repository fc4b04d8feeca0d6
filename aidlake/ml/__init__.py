"""Feature encoding, MLlib models and evaluation metrics."""
