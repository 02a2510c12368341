"""Direct file I/O from tasks, on any file system accessible to both Spark and Arrow."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


class StagedFile:
    """An output stream wrapper that tracks the size and SHA-256 of the bytes written so far."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self._digest = hashlib.sha256()
        self.n_bytes = 0

    def write(self, content: bytes) -> None:
        self._stream.write(content)
        self._digest.update(content)
        self.n_bytes += len(content)

    @property
    def sha256(self) -> str:
        return self._digest.hexdigest()


@contextmanager
def committed_file(folder_uri: str, name: str) -> Iterator[StagedFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``name`` on success.

    Every attempt of a task must write identical bytes, so that it does not matter which one commits last.
    """
    filesystem, folder = _resolve_filesystem(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}.tmp"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield StagedFile(stream)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str, n_bytes: int) -> pa.NativeFile:
    """Open a file for reading and validate its size against ``n_bytes`` from the manifest."""
    filesystem, folder = _resolve_filesystem(folder_uri)
    stream = filesystem.open_input_file(f"{folder}/{name}")
    if (size := stream.size()) != n_bytes:
        stream.close()
        raise ValueError(f"{name} has {size} bytes, but its manifest says {n_bytes}")
    return stream


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
