"""Binary files that tasks write and read in the folder all executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def new_file(folder: str, ending: str):
    """Open a new file of a unique name for writing; yields its location and the stream.

    A task that runs twice writes two files, and only the one that its
    finished run reports is read.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


@contextmanager
def open_file(location: str):
    """Open a file for reading from any place."""
    system, path = fs.FileSystem.from_uri(location)
    with system.open_input_file(path) as source:
        yield source
