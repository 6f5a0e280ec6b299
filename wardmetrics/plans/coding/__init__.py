"""Analyses of diagnosis and case group coding."""
