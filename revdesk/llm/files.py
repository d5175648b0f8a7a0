"""Binary files in the shared folders of a cluster, opened inside tasks by URI."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a file, hdfs, s3 or gs URI."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name only when complete.

    A task that is run again writes the same file again, so a lost executor
    leaves either the whole file or none.
    """
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, path)


def read_range(uri: str, start: int, length: int) -> bytes:
    store, path = locate(uri)
    with store.open_input_file(path) as file:
        file.seek(start)
        return file.read(length)


def list_files(uri: str, suffix: str) -> list[tuple[str, int]]:
    """(URI, bytes) of the files of a folder whose names end in ``suffix``, by name."""
    store, path = locate(uri)
    found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted((f"{uri.rstrip('/')}/{f.base_name}", f.size) for f in found if f.is_file and f.base_name.endswith(suffix))
