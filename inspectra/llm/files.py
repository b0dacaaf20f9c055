"""Files that tasks write themselves into a folder that all workers share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark import TaskContext


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[NativeFile]:
    """An output stream that becomes ``folder/name`` once it is complete.

    Each attempt of a task writes under a name of its own, so a task that is
    repeated or runs twice leaves one whole file.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    attempt = f"{root}/.{name}-{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(attempt) as out:
        yield out
    store.move(attempt, f"{root}/{name}")
