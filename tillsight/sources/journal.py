"""Crash-safe storage for small JSON state."""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from tillsight.sources import files

_VERSION_DIGITS = 10


class Journal:
    """A folder of versioned JSON documents, where the latest version is the current state.

    The journal is append-only and each write is atomic. Only one process may write at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> dict | None:
        """Return the latest document, or ``None`` if the journal is empty."""
        name = self._last_name()
        return (
            json.loads(files.read_text(self._spark, files.join(self._folder, name)))
            if name
            else None
        )

    def require_latest(self) -> dict:
        document = self.latest()
        if document is None:
            raise FileNotFoundError(f"Nothing has been saved in {self._folder}")
        return document

    def latest_or_append(self, default_factory: Callable[[], dict]) -> dict:
        """Return the latest document, first appending ``default_factory()`` if the journal is empty."""
        if self._last_name() is None:
            self.append(default_factory())
        return self.require_latest()

    def append(self, document: dict) -> None:
        name = self._last_name()
        version = int(name.removesuffix(".json")) + 1 if name else 0
        path = files.join(self._folder, f"{version:0{_VERSION_DIGITS}d}.json")
        files.write_text_atomically(self._spark, path, json.dumps(document, indent=1))

    def _last_name(self) -> str | None:
        return next(
            files.list_matching_names(
                self._spark, self._folder, "[0-9]" * _VERSION_DIGITS + ".json"
            ),
            None,
        )
