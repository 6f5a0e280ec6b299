"""Batch jobs. Each reads an input directory, writes its tables and returns the main one as written.

Every job is safe to rerun after a failure. If ``output_dir`` is omitted, tables are written to
scratch storage and kept for the lifetime of the Spark application.
"""
