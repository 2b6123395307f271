"""Direct file I/O from Spark tasks, on any shared file system supported by pyarrow.

Files are located through a manifest table that Spark commits. Orphaned files from failed or speculative task attempts
are not listed in any manifest, so they are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

from threshfold.sources import files


def make_unique_filename(prefix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, path = files.within_task(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = files.within_task(uri)
    return filesystem.open_input_file(path)
