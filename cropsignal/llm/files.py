"""Binary files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> str:
    """A file name that no other task attempt uses; attempts that fail leave files nobody lists."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    context = TaskContext.get()
    part = context.partitionId() if context else 0
    return f"{folder}/{part:06d}-{uuid.uuid4().hex}{suffix}"
