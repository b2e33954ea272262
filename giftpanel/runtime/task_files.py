"""Read and write whole files inside tasks, for formats that have no Spark data source."""

import hashlib
import io
import posixpath
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

from giftpanel.runtime.session import register_module_by_value

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COPY_BUFFER_BYTES = 1 << 20


def resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URL to an Arrow file system and path."""
    scheme, _, rest = url.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(url: str) -> BinaryIO:
    """Open a file for sequential reads."""
    filesystem, path = resolve_filesystem(url)
    return filesystem.open_input_stream(path, compression=None)


def open_seekable(url: str) -> BinaryIO:
    """Open a file for random access. Failed reads raise :class:`StorageError`."""
    return io.BufferedReader(_RandomAccessFile(url), _COPY_BUFFER_BYTES)


class StorageError(Exception):
    """A storage I/O failure, kept distinct from the ``OSError`` that decompressors raise for corrupt data."""


class _RandomAccessFile(io.RawIOBase):
    def __init__(self, url: str):
        filesystem, path = resolve_filesystem(url)
        self._file = filesystem.open_input_file(path)
        self._url, self._size, self._position = url, self._file.size(), 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._size - self._position)
        try:
            data = self._file.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        except OSError as error:
            raise StorageError(f"cannot read {self._url}") from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class AtomicFileWriter:
    """Writes files atomically under a root directory, so failed or retried tasks never publish partial files."""

    def __init__(self, url: str):
        self._url = url

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        filesystem, root = resolve_filesystem(self._url)
        filesystem.create_dir(f"{root}/_drafts")
        return filesystem, root

    def write(self, relative_path: str, content: BinaryIO) -> tuple[str, int, str]:
        """Copy a stream to a file and return the file's URL, size and SHA-256."""
        filesystem, root = self._opened
        temp_path = f"{root}/_drafts/{uuid4().hex}"
        target_path = f"{root}/{relative_path}"
        digest, size = hashlib.sha256(), 0
        with filesystem.open_output_stream(temp_path, compression=None) as sink:
            while chunk := content.read(_COPY_BUFFER_BYTES):
                digest.update(chunk)
                size += sink.write(chunk)
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(temp_path, target_path)
        return f"{self._url}/{relative_path}", size, digest.hexdigest()


register_module_by_value(__name__)
