"""Models trained on stored posts, each evaluated against a simple baseline."""
