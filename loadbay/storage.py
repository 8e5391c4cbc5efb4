"""Access individual files by name on any filesystem that Arrow supports (local, HDFS, S3, GCS).

Spark's writers generate their own file names, and its readers skip empty files and names that
start with a dot or an underscore. Files exchanged with external parties need exact names, so tasks
read and write them through this module.

A *location* is an absolute path or ``scheme://authority/path``. The path is never URL-encoded.
"""

import hashlib
import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

from pyarrow import fs

CHUNK_BYTES = 2**20
UNSTORABLE = "the name is too long to be stored"

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.S
)
_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_UNFINISHED_FILE = re.compile(r"\.[0-9a-f]{32}\.partial")
_ESCAPED_NAME, _NAME_GOES_ON = "%%=", "%%+"
_MAX_NAME_BYTES = 255
_MAX_KEY_BYTES = 3500
_SMALL_FILE_BYTES = 2**20

_store_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class Entry(NamedTuple):
    """A direct child of a folder. ``modified_at`` is UTC; folders have no size or timestamp."""

    name: str
    is_folder: bool
    size_bytes: int | None = None
    modified_at: datetime | None = None
    location: str = ""


def has_scheme(location: str) -> bool:
    """Return whether the location has a URI scheme."""
    return _URI.fullmatch(location) is not None


def store_address(location: str) -> str | None:
    """Return the filesystem URI (scheme and authority) of a location, or None if it is local."""
    uri = _URI.fullmatch(location)
    if uri is None or uri["scheme"] == "file":
        return None
    return f"{_HADOOP_SCHEMES.get(uri['scheme'], uri['scheme'])}://{uri['authority'] or ''}/"


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its filesystem and the path within that filesystem."""
    uri = _URI.fullmatch(location)
    address = store_address(location)
    if address is None:
        return fs.LocalFileSystem(), uri["path"] if uri else location
    if address not in _store_cache:
        _store_cache[address] = fs.FileSystem.from_uri(address)
    filesystem, bucket = _store_cache[address]
    return filesystem, bucket.rstrip("/") + (uri["path"] or "")


def resolve_key(root: str, key: str) -> str:
    """Resolve a slash-separated key to a location under ``root``.

    Keys come from input data, so they are escaped to prevent path traversal. Invalid path segments
    (empty, ``.``, ``..``, containing a NUL, or over 255 bytes) are stored in an escaped form, which
    :func:`list_folder` decodes.

    Raises:
        ValueError: The escaped key exceeds the maximum length.
    """
    if not is_valid_key(key):
        raise ValueError(f"{UNSTORABLE}: {key[:100]}...")
    return f"{root.rstrip('/')}/{_escape_key(key)}"


def is_valid_key(key: str) -> bool:
    """Return whether the key, once escaped, is short enough for :func:`resolve_key`."""
    return len(_escape_key(key).encode()) <= _MAX_KEY_BYTES


def _escape_key(key: str) -> str:
    return "/".join(map(_escape_name, key.split("/")))


def _escape_name(name: str) -> str:
    """Escape a path segment if needed. Long names are split across nested folders."""
    is_reserved = name in ("", ".", "..") or name.startswith(
        (_ESCAPED_NAME, _NAME_GOES_ON)
    )
    if not (is_reserved or "\0" in name or len(name.encode()) > _MAX_NAME_BYTES):
        return name
    segments = re.findall(".{1,60}", name, re.S) or [""]
    *parents, leaf = (
        segment.replace("%", "%25").replace("\0", "%00") for segment in segments
    )
    return (
        "".join(f"{_NAME_GOES_ON}{segment}/" for segment in parents)
        + _ESCAPED_NAME
        + leaf
    )


@contextmanager
def create_file(location: str) -> Iterator[BinaryIO]:
    """Open a file for an atomic write, using a temporary file that is renamed on success.

    Readers never see a partial file, and a retried task simply overwrites the earlier output.
    """
    filesystem, path = open_store(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def open_file(location: str) -> BinaryIO:
    """Open a file for random-access reads. Small files are fetched in a single request."""
    filesystem, path = open_store(location)
    stream = filesystem.open_input_file(path)
    if stream.size() > _SMALL_FILE_BYTES:
        return stream
    with stream:
        return io.BytesIO(stream.read())


def read_bytes(location: str) -> bytes:
    """Return the content of a file."""
    with open_file(location) as stream:
        return stream.read()


def write_bytes(location: str, content: bytes) -> None:
    """Write bytes to a file, overwriting it if it exists."""
    with create_file(location) as stream:
        stream.write(content)


def write_stream(location: str, source: BinaryIO) -> tuple[int, str]:
    """Write a stream of any length to a file, and return its size and SHA-256 checksum."""
    digest, size = hashlib.sha256(), 0
    with create_file(location) as stream:
        while chunk := source.read(CHUNK_BYTES):
            digest.update(chunk)
            size += stream.write(chunk)
    return size, digest.hexdigest()


def copy_file(source: str, location: str) -> tuple[int, str]:
    """Copy a file between any two filesystems, and return its size and SHA-256 checksum."""
    with open_file(source) as stream:
        return write_stream(location, stream)


def move_file(source: str, location: str) -> None:
    """Move a file within its filesystem. Idempotent, so it is safe on task retries."""
    filesystem, path = open_store(location)
    filesystem.create_dir(posixpath.dirname(path))
    try:
        filesystem.move(open_store(source)[1], path)
    except FileNotFoundError:
        if not exists(location):
            raise


def get_file_size(location: str) -> int:
    """Return the size of a file in bytes."""
    filesystem, path = open_store(location)
    return filesystem.get_file_info(path).size


def make_folder(location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = open_store(location)
    filesystem.create_dir(path)


def exists(location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = open_store(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_folder(location: str) -> Iterator[Entry]:
    """Yield a folder's direct children, skipping partial files. A missing folder yields nothing."""
    filesystem, path = open_store(location)
    for entry in (
        _list_local(path)
        if filesystem.type_name == "local"
        else _list_store(filesystem, path)
    ):
        name, child = entry.name, f"{location}/{entry.name}"
        if name.startswith(_NAME_GOES_ON) and entry.is_folder:
            prefix = unquote(name.removeprefix(_NAME_GOES_ON))
            yield from (
                nested._replace(name=prefix + nested.name)
                for nested in list_folder(child)
            )
        elif name.startswith(_ESCAPED_NAME):
            yield entry._replace(
                name=unquote(name.removeprefix(_ESCAPED_NAME)), location=child
            )
        elif not _UNFINISHED_FILE.fullmatch(name):
            yield entry._replace(location=child)


def _list_local(path: str) -> Iterator[Entry]:
    """Lazily list a local folder of any size. Symlinks to folders are skipped to avoid cycles."""
    if not os.path.isdir(path):
        return
    with os.scandir(path) as children:
        for child in children:
            if child.is_dir(follow_symlinks=False):
                yield Entry(child.name, True)
            elif child.is_file():
                with suppress(FileNotFoundError):
                    stat = child.stat()
                    yield Entry(
                        child.name, False, stat.st_size, _nanos_to_utc(stat.st_mtime_ns)
                    )


def _list_store(filesystem: fs.FileSystem, path: str) -> Iterator[Entry]:
    for child in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if child.is_file:
            yield Entry(
                child.base_name, False, child.size, _nanos_to_utc(child.mtime_ns)
            )
        elif child.type == fs.FileType.Directory:
            yield Entry(child.base_name, True)


def _nanos_to_utc(nanoseconds: int) -> datetime:
    return datetime.fromtimestamp(nanoseconds / 1e9, UTC).replace(tzinfo=None)
