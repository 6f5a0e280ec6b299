"""All-or-nothing replacement of multiple folders, with crash recovery.

A transaction writes its files under ``_staging``, records the required renames in a manifest, and
applies them. It commits when one final rename moves its folder out of ``_staging``. A manifest left
in ``_staging`` belongs to an interrupted transaction, which ``recover`` rolls back.

Replaced data is backed up under ``_replaced``. A backup expires once every path in it has been
replaced again, and is then deleted if this application wrote it. Files written by other
applications are never deleted: ``expired_copies`` lists them for the folder's owner to clean up.
"""

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wardmetrics.storage import files

_STAGING, _REPLACED = "_staging", "_replaced"
_NEW, _MOVES = "_new", "_moves"
_ROLLED_BACK_SUFFIX = "-undone"

type _Moves = list[tuple[str, str]]

# Prevents a job's threads from rolling back each other's in-flight renames.
_rename_lock = threading.RLock()
# Maps each path to the fingerprint of this application's last write to it.
_stored_here: dict[str, str] = {}
# Maps each path to its latest backup folder, if this application wrote everything in that folder.
_own_copies: dict[str, files.ManagedFolder] = {}


class FileTransaction:
    """Staged replacements for files and folders under ``root``. Create one with ``changing``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        self._folder = files.ManagedFolder(spark, files.join(root, _STAGING), timestamp)
        self._targets: list[str] = []

    def staged(self, *names: str) -> str:
        """Return the staging path that holds a target's new content until commit."""
        return files.join(self._folder.path, _NEW, *names)

    def replace(self, *names: str) -> str:
        """Register a target and return its staging path. Staging nothing removes the target."""
        self._targets.append("/".join(names))
        return self.staged(*names)

    def _commit(self) -> None:
        staging_dir = files.join(_STAGING, self._folder.name)
        existing = [
            name
            for name in self._targets
            if files.exists(self._spark, self._path(name))
        ]
        staged = [
            name
            for name in self._targets
            if files.exists(self._spark, self.staged(name))
        ]
        moves = [(name, files.join(staging_dir, name)) for name in existing]
        moves += [(files.join(staging_dir, _NEW, name), name) for name in staged]
        all_owned = all(
            _stored_here.get(self._path(name)) == self._fingerprint(name)
            for name in existing
        )
        with _rename_lock:
            if existing or len(moves) > 1:
                files.write_text(
                    self._spark, self._path(staging_dir, _MOVES), json.dumps(moves)
                )
            try:
                for source, target in moves:
                    files.move(self._spark, self._path(source), self._path(target))
                if existing:
                    self._folder.move_into(self._path(_REPLACED))
                else:
                    self._folder.remove()
            except BaseException:
                recover(self._spark, self._root)
                raise
            self._expire([self._path(name) for name in existing], all_owned)
        _stored_here.update(
            {self._path(name): self._fingerprint(name) for name in staged}
        )

    def _expire(self, replaced_paths: list[str], all_owned: bool) -> None:
        old_backups = {
            _own_copies.pop(path) for path in replaced_paths if path in _own_copies
        }
        if all_owned:
            _own_copies.update(dict.fromkeys(replaced_paths, self._folder))
        for folder in old_backups.difference(_own_copies.values()):
            folder.remove()

    def _path(self, *names: str) -> str:
        return files.join(self._root, *names)

    def _fingerprint(self, name: str) -> str:
        return files.fingerprint(self._spark, self._path(name))


@contextmanager
def changing(spark: SparkSession, root: str) -> Iterator[FileTransaction]:
    """Open a transaction that commits when the block exits, or aborts if the block raises."""
    transaction = FileTransaction(spark, root)
    try:
        yield transaction
    except BaseException:
        transaction._folder.remove()
        raise
    transaction._commit()


def recover(spark: SparkSession, root: str) -> None:
    """Roll back transactions interrupted mid-commit. Safe to rerun if recovery is interrupted."""
    with _rename_lock:
        for name in files.list_names(spark, files.join(root, _STAGING)):
            folder = files.join(root, _STAGING, name)
            moves = _read_move_manifest(spark, folder)
            for move in reversed(moves):
                source, target = (files.join(root, path) for path in move)
                if files.exists(spark, target) and not files.exists(spark, source):
                    files.move(spark, target, source)
            if moves:
                files.move(
                    spark,
                    folder,
                    files.join(root, _REPLACED, name + _ROLLED_BACK_SUFFIX),
                )


def expired_copies(spark: SparkSession, root: str) -> list[str]:
    """List the folders under ``_replaced`` that do not hold the latest backup of any path."""
    expired, seen_paths = [], set()
    for name in reversed(files.list_names(spark, files.join(root, _REPLACED))):
        folder = files.join(root, _REPLACED, name)
        moves = (
            []
            if name.endswith(_ROLLED_BACK_SUFFIX)
            else _read_move_manifest(spark, folder)
        )
        backed_up_paths = {
            source for source, target in moves if target.startswith(f"{_STAGING}/")
        }
        if backed_up_paths <= seen_paths:
            expired.append(folder)
        seen_paths |= backed_up_paths
    return sorted(expired)


def _read_move_manifest(spark: SparkSession, folder: str) -> _Moves:
    """Read the manifest. Renames only start once it is complete, so treat invalid JSON as empty."""
    try:
        return json.loads(files.read_text(spark, files.join(folder, _MOVES)) or "[]")
    except json.JSONDecodeError:
        return []
