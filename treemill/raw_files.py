"""Executor-side XML file I/O for operations that Spark's readers and writers don't support.

Provides byte-range reads, custom output file names, and listings that include empty files, using
Arrow's file systems. URIs must be under one returned by :func:`register_storage_path`.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from treemill import storage
from treemill.file_clients import connect, resolve_mounts

_WRITE_BUFFER_BYTES = 64 * 1024

# The session's storage settings. They are serialized to tasks with this module's functions, and
# never passed in rows, which might be persisted.
_settings: dict[str, str] = {}
_clients: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}


def register_storage_path(path: str) -> str:
    """Return a path's qualified URI and capture the storage settings tasks need to access it."""
    uri = storage.qualify_path(path)
    if (
        not uri.startswith("file:")
        and (current := storage.get_file_system_settings()) != _settings
    ):
        _clients.clear()
        _settings.clear()
        _settings.update(current)
    return uri


def is_local(uri: str) -> bool:
    """Return whether a URI resolves to a locally mounted file system."""
    return resolve_mounts(uri, _settings).scheme == "file"


def file_size(uri: str) -> int | None:
    """Return a file's size in bytes, or None if the URI is a folder or does not exist."""
    file_system, path = _resolve_file_system(uri)
    file_info = file_system.get_file_info(path)
    return file_info.size if file_info.is_file else None


def list_folder(uri: str) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` for each entry in a folder; the size is None for subfolders."""
    file_system, path = _resolve_file_system(uri)
    if is_local(uri):
        # Unlike Arrow, os.scandir doesn't load the whole listing into memory.
        with os.scandir(path) as entries:
            yield from (
                (e.name, None if e.is_dir() else e.stat().st_size) for e in entries
            )
    else:
        entries = file_system.get_file_info(fs.FileSelector(path))
        yield from ((e.base_name, e.size if e.is_file else None) for e in entries)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_file_system(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to ``uri`` on success.

    Readers never see a partial file, and task retries don't create duplicates.
    """
    file_system, path = _resolve_file_system(uri)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def move_file(uri: str, target_uri: str) -> None:
    """Move a file within the same file system."""
    (file_system, path), (_, target_path) = _resolve_file_system(
        uri
    ), _resolve_file_system(target_uri)
    file_system.create_dir(posixpath.dirname(target_path))
    file_system.move(path, target_path)


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to its file system and the path within it."""
    scheme, authority, path = resolve_mounts(uri, _settings)
    if (scheme, authority) not in _clients:
        _clients[scheme, authority] = connect(scheme, authority, _settings)
    file_system, prefix = _clients[scheme, authority]
    return file_system, posixpath.normpath(prefix + path)
