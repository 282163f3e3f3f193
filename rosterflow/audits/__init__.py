"""Data tests and reconciliations. Each returns its findings, so an empty result usually means a pass."""
