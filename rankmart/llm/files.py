"""Binary files on shared storage, written and read by tasks.

``folder`` is a local path or a URI that ``pyarrow.fs`` opens (file, hdfs, s3,
gs, abfs). Every attempt of a task writes under a new name and reports it as a
row; the table of these rows is the list of valid files, so what a lost or
repeated attempt left behind is never read.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs


def create(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file's full name and its open output stream."""
    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(name)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return name, system.open_output_stream(path, compression=None)  # the suffix would choose one


def open_file(name: str) -> BinaryIO:
    """Open a file for reading at any position."""
    system, path = fs.FileSystem.from_uri(name)
    return system.open_input_file(path)
