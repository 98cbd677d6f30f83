"""Files that Python tasks write to and read from the cluster's shared folder.

A task gives every file a name of its own and reports it in its output rows.  Readers
open only reported files, so those of lost or repeated attempts do no harm.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def create(folder: str, label: str, ending: str) -> tuple[str, NativeFile]:
    """A new file in ``folder`` (a path or URI): its path, and a stream to write it."""
    path = f"{folder.rstrip('/')}/{label}-{uuid.uuid4().hex}.{ending}"
    system, place = FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(place, compression=None)


def open_file(path: str) -> NativeFile:
    system, place = FileSystem.from_uri(path)
    return system.open_input_file(place)
