"""Plain files on storage that all executors share, written and read by tasks."""

from __future__ import annotations

import re
from contextlib import contextmanager


def store(path: str):
    """The Arrow file system of a path or URI, and the path on it."""
    from pyarrow import fs

    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str):
    """A stream whose file takes its name once it is complete. A task that runs
    again, or twice at once, leaves one whole file; an error leaves none."""
    from pyspark import TaskContext

    task = TaskContext.get()
    system, name = store(path)
    part = f"{name}.{task.taskAttemptId() if task else 'part'}.tmp"
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    try:
        with system.open_output_stream(part, compression=None) as out:
            yield out
    except BaseException:
        system.delete_file(part)
        raise
    system.move(part, name)


def open_stream(path: str):
    system, name = store(path)
    return system.open_input_stream(name, compression=None)


def read_range(path: str, offset: int, length: int) -> bytes:
    system, name = store(path)
    with system.open_input_file(name) as source:
        source.seek(offset)
        return source.read(length)


def file_names(folder: str) -> list[str]:
    """Names of the files directly in a folder, hidden ones included."""
    from pyarrow import fs

    system, name = store(folder)
    return [f.base_name for f in system.get_file_info(fs.FileSelector(name)) if f.type == fs.FileType.File]
