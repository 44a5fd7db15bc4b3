"""Train the two classifiers. Rows stay on the executors; only parameters and fixed-size aggregates are transferred."""
