"""Binary files that tasks write to and read from the session's shared storage.

Paths are URIs of any file system that Arrow can open. A file appears under
its name only when it is whole, so a task that is run again, or twice at
once, leaves the same single file.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


@contextlib.contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A stream to write ``folder/name``, which is put in place at the end of the block."""
    system, path = located(folder)
    system.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished, compression=None) as stream:
        yield stream
    system.move(unfinished, f"{path}/{name}")


@contextlib.contextmanager
def reading(uri: str) -> Iterator[pa.NativeFile]:
    """A buffered stream over the file at ``uri``."""
    system, path = located(uri)
    with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        yield stream
