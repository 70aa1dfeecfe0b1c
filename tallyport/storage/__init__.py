"""Storage for checkpoints and atomically committed output tables."""
