"""DataFrame-to-DataFrame operators. Column names and thresholds are arguments."""
