"""Track finished steps so that an interrupted job can resume where it left off."""

import hashlib
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched

from pyspark import inheritable_thread_target

from wardmetrics.storage import files
from wardmetrics.storage.outputs import OutputFolder

Step = str | int

_STARTED = "started"
_MAX_CONCURRENT_PASSES = 2


class ProgressTracker:
    """Track the finished steps of ``job`` with marker files in an output folder.

    ``depends_on`` holds the parameters and input fingerprints that determine the result. A step
    only counts as finished while these match, so changing the input or parameters reruns it.
    ``per_step`` adds dependencies for individual steps.
    """

    def __init__(
        self,
        output: OutputFolder,
        job: str,
        *depends_on: object,
        per_step: Mapping[Step, object] | None = None,
    ):
        self._spark = output.spark
        self._folder = output.path("_progress", job)
        self._can_resume = not output.temporary
        self._depends_on = depends_on
        self._per_step = per_step or {}

    def is_finished(self, step: Step) -> bool:
        return files.read_text(self._spark, self._marker(step)) == self._signature(step)

    def unfinished(self, steps: Iterable[Step]) -> list[Step]:
        return [step for step in steps if not self.is_finished(step)]

    def forget(self, steps: Iterable[Step]) -> None:
        """Mark the steps as unfinished. Call this before modifying their output."""
        for step in steps:
            files.write_text(self._spark, self._marker(step), _STARTED)

    def finish(
        self,
        steps: Iterable[Step],
        process_batch: Callable[[Sequence[Step]], None],
        batch_size: int = 1,
    ) -> None:
        """Run ``process_batch`` on unfinished steps, ``batch_size`` at a time, saving progress.

        Batches run concurrently to keep the cluster busy while one is planning or committing. No
        new batch starts after a failure. A temporary output cannot be resumed, so all its steps run
        in a single batch and the input is scanned once.
        """
        if not self._can_resume:
            process_batch(list(steps))
            return
        failed = threading.Event()

        def run_batch(batch: Sequence[Step]) -> None:
            if not failed.is_set():
                try:
                    with self.running(*batch):
                        process_batch(batch)
                except BaseException:
                    failed.set()
                    raise

        batches = batched(self.unfinished(steps), batch_size)
        with ThreadPoolExecutor(_MAX_CONCURRENT_PASSES) as pool:
            list(pool.map(inheritable_thread_target(self._spark)(run_batch), batches))

    @contextmanager
    def running(self, *steps: Step) -> Iterator[None]:
        """Mark the steps as finished if the block succeeds.

        They are first marked as started, because the block may corrupt an earlier run's output.
        """
        self.forget(steps)
        yield
        for step in steps:
            files.write_text(self._spark, self._marker(step), self._signature(step))

    def _signature(self, step: Step) -> str:
        dependencies = (self._depends_on, self._per_step.get(step))
        return hashlib.sha256(repr(dependencies).encode()).hexdigest()

    def _marker(self, step: Step) -> str:
        return files.join(self._folder, str(step))
