"""Commit log that tracks completed writes to a folder."""

from __future__ import annotations

import json
from typing import Any

from treemill import storage


class CommitLog:
    """Stores one small JSON file per commit, numbered from 1 and written after the commit's data.

    Readers only use committed data, so they never see the partial output of an interrupted run,
    and the next run overwrites it.
    """

    def __init__(self, folder: str) -> None:
        self._folder = f"{folder}/_commits"

    def count(self) -> int:
        """Return the number of commits."""
        return storage.count_entries(self._folder, "[0-9]*.json")

    def latest(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        count = self.count()
        return (
            json.loads(storage.read_text(f"{self._folder}/{count}.json"))
            if count
            else {}
        )

    def commit(self, **metadata: Any) -> None:
        """Append a commit with the given metadata."""
        storage.write_text_atomic(
            f"{self._folder}/{self.count() + 1}.json", json.dumps(metadata)
        )
