"""Archival of stale output, so that it isn't read together with the output of a rerun.

Output that is listed in a previous run's manifest and not rewritten by the rerun is moved to the
hidden folder :data:`SUPERSEDED_FOLDER`, which Spark and similar readers ignore. Nothing is deleted,
and files that were not written by a run are never touched.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from treemill import raw_files, storage
from treemill.frames import Record, map_file_rows
from treemill.sinks.parquet import WrittenTable
from treemill.sources.files import MANIFEST, MANIFEST_SCHEMA

SUPERSEDED_FOLDER = "_superseded"

_TABLE_MANIFEST = "_tables.json"
_PENDING_MANIFESTS_FOLDER = f"{SUPERSEDED_FOLDER}/manifests"


def archive_superseded_tables(
    folder: str, written_tables: Iterable[WrittenTable]
) -> None:
    """Archive the previous run's tables that were not rewritten, and update the table manifest."""
    manifest_path = f"{folder}/{_TABLE_MANIFEST}"
    archive_path = _new_archive_path(folder)
    current_names = sorted(
        table.path.removeprefix(f"{folder}/") for table in written_tables
    )
    previous_names = (
        json.loads(storage.read_text(manifest_path))
        if storage.exists(manifest_path)
        else []
    )
    for name in set(previous_names) - set(current_names):
        if ".." not in name.split("/") and storage.exists(f"{folder}/{name}"):
            storage.move(f"{folder}/{name}", f"{archive_path}/{name}")
    storage.write_text(manifest_path, json.dumps(current_names))


def back_up_manifest(folder: str) -> None:
    """Back up the manifest for :func:`archive_superseded_chunks`, so it survives a failed run."""
    if storage.count_entries(f"{folder}/{MANIFEST}", "*.parquet"):
        storage.move(
            f"{folder}/{MANIFEST}",
            f"{folder}/{_PENDING_MANIFESTS_FOLDER}/{uuid.uuid4().hex}",
        )
        storage.create_folder(f"{folder}/{MANIFEST}")


def archive_superseded_chunks(folder: str, manifest: DataFrame) -> None:
    """Archive files that are listed in backed-up manifests but not in ``manifest``.

    Files are moved on the executors, and only if their size still matches the recorded size.
    """
    pending_path = f"{folder}/{_PENDING_MANIFESTS_FOLDER}"
    archive_path = _new_archive_path(folder)
    if not storage.exists(pending_path):
        return

    def archive_files(files: Iterator[Record]) -> Iterator[Record]:
        for file in files:
            if (
                raw_files.file_size(path := f"{folder}/{file['source_file']}")
                == file["size"]
            ):
                raw_files.move_file(path, f"{archive_path}/{file['source_file']}")
                yield file

    reader = manifest.sparkSession.read.schema(MANIFEST_SCHEMA)
    previous_files = reader.parquet(pending_path, recursiveFileLookup=True).select(
        "source_file", "size"
    )
    stale_files = previous_files.distinct().join(manifest, "source_file", "anti")
    map_file_rows(stale_files, archive_files, "size bigint").write.save(
        format="noop", mode="append"
    )
    storage.move(pending_path, f"{archive_path}/{MANIFEST}")


def _new_archive_path(folder: str) -> str:
    return f"{folder}/{SUPERSEDED_FOLDER}/{uuid.uuid4().hex}"
