"""Staged models, marts and the loader, composed from the operators."""
