"""Streaming jobs that update tables incrementally as files land in the input folder.

Stays and claims can arrive years late and must still be included, so no job uses a watermark. Each
job stores its checkpoint next to its tables and gives the same result regardless of batching, arrival
order or restarts. By default a job processes the available data, stops and returns its table.
"""
