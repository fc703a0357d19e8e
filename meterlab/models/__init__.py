"""Per-home models, trained and applied across all homes at once. Models are represented as ordinary tables."""
