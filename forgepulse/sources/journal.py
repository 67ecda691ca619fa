"""A commit log for atomically updating small JSON state on any Hadoop file system."""

import json
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from forgepulse.sources.storage import (
    child_path,
    exists,
    list_names,
    move,
    read_text,
    write_text,
)

_HINT_FILE = "latest"


@dataclass(frozen=True)
class Journal:
    """A folder of versioned entries, the latest holding the current state. Assumes a single writer.

    A hint file points to a recent entry, so the folder is listed only if that file is missing or
    corrupt.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest entry, or an empty dict if nothing has been committed."""
        version = self._last_number()
        return (
            json.loads(read_text(self.spark, self._entry(version))) if version else {}
        )

    def write(self, state: dict) -> None:
        version = self._last_number() + 1
        staging_path = child_path(self.folder, f"draft-{uuid.uuid4().hex}")
        write_text(self.spark, staging_path, json.dumps(state))
        move(self.spark, staging_path, self._entry(version))
        write_text(self.spark, child_path(self.folder, _HINT_FILE), str(version))

    def _last_number(self) -> int:
        try:
            version = int(read_text(self.spark, child_path(self.folder, _HINT_FILE)))
        except (Py4JJavaError, ValueError):
            names = list_names(self.spark, self.folder)
            version = max((int(name) for name in names if name.isdigit()), default=0)
        while exists(self.spark, self._entry(version + 1)):
            version += 1
        return version

    def _entry(self, version: int) -> str:
        return child_path(self.folder, f"{version:010d}")
