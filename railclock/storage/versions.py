"""Numbered version directories, where the latest one with a published manifest is current.

A failed write leaves the current version unchanged, and readers can finish on the version they
started with. Only one writer at a time is supported.
"""

import json
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from railclock.storage.folders import list_names, read_text, overwrite_text, write_text

PUBLISHED_FILE = "_published.json"
LAST_ATTEMPT_FILE = "_last_attempt"
VERSION_DIGITS = 8


class VersionStore:
    """The versions at ``path``. Finding the current one takes two reads, regardless of version count."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def begin(self) -> int:
        """Allocate and return the version number for a new write attempt."""
        number = self._last_attempt() + 1
        overwrite_text(
            self.spark,
            f"{self.path}/{LAST_ATTEMPT_FILE}",
            f"{number:0{VERSION_DIGITS}d}",
        )
        return number

    def publish(self, number: int, manifest: dict) -> None:
        """Make a write attempt the current version by writing its ``manifest``."""
        write_text(
            self.spark, f"{self.folder(number)}/{PUBLISHED_FILE}", json.dumps(manifest)
        )

    def current(self) -> tuple[int, dict]:
        """Return the latest published version number and manifest, or ``(0, {})`` if none exists."""
        for number in range(self._last_attempt(), 0, -1):
            if (manifest := self.fields(number)) is not None:
                return number, manifest
        return 0, {}

    def fields(self, number: int) -> dict | None:
        """Return a version's manifest, or ``None`` if it was never published or has been removed."""
        text = read_text(self.spark, f"{self.folder(number)}/{PUBLISHED_FILE}")
        return json.loads(text) if text else None

    def folder(self, number: int) -> str:
        """Return the directory of a write attempt."""
        return f"{self.path}/{number:0{VERSION_DIGITS}d}"

    def folders_before(self, current: int, in_use: set[int]) -> list[str]:
        """List the directories of attempts before ``current``, excluding those still ``in_use``."""
        return [
            self.folder(n) for n in self._attempts() if n < current and n not in in_use
        ]

    def _last_attempt(self) -> int:
        """Read the last-attempt marker, or list the directories if it is missing or mid-write."""
        with suppress(Py4JError, PySparkException):
            marker = read_text(self.spark, f"{self.path}/{LAST_ATTEMPT_FILE}") or ""
            if len(marker) == VERSION_DIGITS:
                return int(marker)
        return max(self._attempts(), default=0)

    def _attempts(self) -> list[int]:
        return [
            int(name) for name in list_names(self.spark, self.path) if name.isdecimal()
        ]
