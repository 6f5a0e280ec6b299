"""Charlson comorbidity, per stay and per person."""
