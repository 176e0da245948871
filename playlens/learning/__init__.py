"""Training, persistence and inference for the would-recommend classifier."""
