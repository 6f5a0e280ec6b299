"""Summaries of hospital activity."""
