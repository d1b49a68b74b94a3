"""Models trained on data from benchmark load runs."""
