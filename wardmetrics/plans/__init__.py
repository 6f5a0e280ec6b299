"""Analyses expressed as DataFrame plans, grouped by subject.

Each module defines reusable transformations first, which take DataFrames or a ``HospitalData``,
followed by its queries, which take a SparkSession and an input directory.
"""
