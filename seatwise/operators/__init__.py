"""Reusable, skew-aware DataFrame building blocks (first-wins ranking, latest per key, top-k)."""
