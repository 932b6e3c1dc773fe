"""Binary files in any store that Arrow can open, written by tasks and listed by a manifest.

A task writes to a file name that no other attempt uses and reports it when it
has finished. The manifest, written last, names the files of the tasks that
count, so files of lost executors and repeated attempts are never read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.datasource import WriterCommitMessage

MANIFEST = "_manifest.json"


@dataclass
class WrittenFile(WriterCommitMessage):
    """What a finished task reports: its place in the order, its file, and how many items that holds."""

    partition: int
    name: str
    items: int


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it."""
    return fs.FileSystem.from_uri(uri)


def listed(folder: str, suffix: str) -> list[str]:
    """Addresses of the files in ``folder`` that end in ``suffix``, by name."""
    store, path = opened(folder)
    found = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(suffix)]
    return [folder[: folder.index(path)] + name for name in sorted(found)]


def new_name(suffix: str) -> tuple[int, str]:
    """The task's partition number and a file name for this attempt alone."""
    partition = TaskContext.get().partitionId()
    return partition, f"part-{partition:06d}-{uuid.uuid4().hex}{suffix}"


def write_manifest(folder: str, files: list[WrittenFile]) -> None:
    store, path = opened(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{MANIFEST}") as out:
        out.write(json.dumps([asdict(f) for f in sorted(files, key=lambda f: f.partition)]).encode())


def read_manifest(folder: str) -> list[WrittenFile]:
    """The files of ``folder`` in order."""
    store, path = opened(folder)
    with store.open_input_stream(f"{path}/{MANIFEST}") as file:
        return [WrittenFile(**f) for f in json.loads(file.read())]
