"""The shot outcome (make or miss) model: features, training, evaluation, uses and a baseline."""
