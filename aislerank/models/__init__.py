"""Train, score and evaluate recommendation models."""
