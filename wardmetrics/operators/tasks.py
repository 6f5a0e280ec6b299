"""Helpers for distributing the library to executors and running independent steps concurrently."""

import io
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from pathlib import Path

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from wardmetrics.storage import files
from wardmetrics.storage.scratch import shared_folder

_MAX_CONCURRENT_STEPS = 6


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool, overlapping Spark jobs to keep the cluster busy."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(func), item)
            for item in items
        ]
    return [future.result() for future in futures]


@cache
def ship_library(context: SparkContext) -> None:
    """Zip and distribute this library so executors can import it when only the driver has it."""
    package_root = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_root.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_root.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = files.create_temporary_folder(spark, shared_folder(spark))
    path = files.join(folder.path, "wardmetrics-modules.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
