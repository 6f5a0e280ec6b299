"""Surgical volumes and same-day surgery performance."""
