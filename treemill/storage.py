"""Utilities for folders and small files on any file system that Spark can access.

These functions use the session's Hadoop configuration, so they can only run on the driver.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

MB = 1024 * 1024

_MAX_FOLDER_NAME_LENGTH = 200
_UNSAFE_NAME_CHARS = re.compile(rb"^[._]|[^A-Za-z0-9._-]")
_GLOB_SPECIAL_CHARS = re.compile(r"[\\*?\[\]{}]")


def qualify_path(path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved against Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(path)
    return fs.makeQualified(hadoop_path).toString()


def encode_folder_name(name: str) -> str:
    """Encode a name from user input or data as a single, non-hidden, collision-free folder name."""
    escaped = (
        _UNSAFE_NAME_CHARS.sub(
            lambda match: b"~%02x" % match[0][0], name.encode()
        ).decode()
        or "~"
    )
    if len(escaped) <= _MAX_FOLDER_NAME_LENGTH:
        return escaped
    return f"{escaped[:_MAX_FOLDER_NAME_LENGTH]}~{hashlib.sha256(name.encode()).hexdigest()[:32]}"


def exists(path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(path)
    return fs.exists(hadoop_path)


def is_file(path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(path)
    return fs.isFile(hadoop_path)


def create_folder(path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(path)
    fs.mkdirs(hadoop_path)


def move(path: str, new_path: str) -> None:
    """Move a file or folder within a file system. The destination must not exist."""
    create_folder(posixpath.dirname(new_path))
    fs, hadoop_path = _resolve_hadoop_path(path)
    if exists(new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(new_path)[1]
    ):
        raise FileExistsError(f"{path} could not be moved to {new_path}")


def list_folder(path: str) -> Iterator[tuple[str, int | None]]:
    """Lazily yield ``(name, size)`` for each entry in a folder. The size is None for subfolders."""
    fs, hadoop_path = _resolve_hadoop_path(path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        yield entry.getPath().getName(), None if entry.isDirectory() else entry.getLen()


def get_file_system_settings() -> dict[str, str]:
    """Return the session's Hadoop file system settings: mounts, endpoints and credentials."""
    sc = SparkSession.active().sparkContext
    settings = sc._jsc.hadoopConfiguration().getValByRegex(r"^d?fs\.")
    # Serialize to JSON, since fetching entries individually would take hundreds of JVM calls.
    object_mapper = getattr(sc._jvm, "com.fasterxml.jackson.databind.ObjectMapper")()
    return json.loads(object_mapper.writeValueAsString(settings))


def count_entries(folder: str, pattern: str) -> int:
    """Count a folder's files and subfolders that match a glob; the folder need not exist."""
    escaped = _GLOB_SPECIAL_CHARS.sub(r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_hadoop_path(f"{escaped}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ())


def read_text(path: str) -> str:
    """Read a small UTF-8 file, such as a mapping."""
    fs, hadoop_path = _resolve_hadoop_path(path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_text_atomic(path: str, text: str) -> None:
    """Atomically write a small UTF-8 file. The file must not already exist."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    write_text(temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another run has written {path}")


@contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = SparkSession.active().sparkContext
    jvm = sc._jvm
    hadoop_conf = sc._jsc.hadoopConfiguration()
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(path)
    try:
        fs = hadoop_path.getFileSystem(hadoop_conf)
    except (Py4JJavaError, PySparkException) as error:
        raise FileNotFoundError(f"the storage of {path} cannot be reached") from error
    if fs.getUri().getScheme() == "file":
        # Use the raw local file system, as a hand-edited mapping would fail checksum verification.
        fs = (
            getattr(jvm, "org.apache.hadoop.fs.FileSystem")
            .getLocal(hadoop_conf)
            .getRaw()
        )
    return fs, hadoop_path
