"""Shared utilities for corpus operators: array representations of text and Spark helpers."""
