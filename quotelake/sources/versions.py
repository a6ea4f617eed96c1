"""Versioned manifest files that list a table's data directories.

Spark's partition overwrite deletes old files before moving new ones into place, so a job that fails
mid-commit can lose data. Instead, each write here is a regular Spark write to a new directory, which
becomes visible only once a new manifest references it::

    silver/write=00000001-5f0c.../month=2024-02-01/part-....parquet
    silver/write=00000002-9a41.../month=2024-03-01/part-....parquet
    silver/_versions/00000002.json

These files are never modified or deleted, so a DataFrame read before a write remains a valid snapshot.
"""

import json
import uuid
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from py4j.protocol import Py4JJavaError

from quotelake.errors import ConcurrentWriteError
from quotelake.sources.folders import Folder

# Periodically updated with the current version number, so finding the latest avoids listing the full history.
VERSION_HINT_PATH = "_versions/recent"
VERSIONS_PER_HINT = 16


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table."""

    by_month: bool
    """Whether dates are partitioned by month instead of by day. Fixed at table creation."""
    adopted: str | None = None
    """Path to a pre-existing dataset that backs every partition not yet written."""
    table_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    number: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    """Maps each partition to the IDs of the writes that contain its rows."""
    notes: dict[str, Any] = field(default_factory=dict)
    """Small job metadata values committed atomically with the data."""

    def next_write(self) -> str:
        """Generate a unique write ID for the next version."""
        return f"{self.number + 1:08d}-{uuid.uuid4().hex}"

    def after(
        self,
        write_id: str,
        written: Iterable[str],
        replaced: Iterable[str],
        notes: dict[str, Any],
    ) -> "Version":
        """Return the next version, clearing ``replaced`` partitions and adding ``write_id`` to ``written`` ones."""
        retained = self.writes | {part: [] for part in replaced}
        writes = retained | {
            part: [*retained.get(part, ()), write_id] for part in written
        }
        return replace(
            self, number=self.number + 1, writes=writes, notes=self.notes | notes
        )


def get_write_version(write_id: str) -> int:
    """Parse the version number from a write ID or its directory name."""
    return int(write_id.removeprefix("write=").partition("-")[0])


def _version_file_path(number: int) -> str:
    return f"_versions/{number:08d}.json"


def _find_latest_version_number(table_dir: Folder) -> int | None:
    """Scan forward from the hint, falling back to a full listing if it is missing, partially written or expired."""
    with suppress(Py4JJavaError, ValueError):
        if table_dir.holds(VERSION_HINT_PATH) and table_dir.holds(
            _version_file_path(number := int(table_dir.read_text(VERSION_HINT_PATH)))
        ):
            while table_dir.holds(_version_file_path(number + 1)):
                number += 1
            return number
    filename = table_dir.last_matching("_versions/*.json")
    return int(filename.removesuffix(".json")) if filename else None


def read_latest_version(table_dir: Folder) -> Version | None:
    """The current version, or None if the table does not exist."""
    number = _find_latest_version_number(table_dir)
    return (
        None
        if number is None
        else Version(**json.loads(table_dir.read_text(_version_file_path(number))))
    )


def list_stale_version_files(table_dir: Folder) -> list[str]:
    """List version files older than the hinted version, or all but the latest if there is no hint."""
    cutoff = (
        f"_versions/{table_dir.read_text(VERSION_HINT_PATH)}.json"
        if table_dir.holds(VERSION_HINT_PATH)
        else None
    )
    return [
        name
        for name in table_dir.matching("_versions/*.json")[:-1]
        if cutoff is None or name < cutoff
    ]


def publish(table_dir: Folder, version: Version) -> None:
    """Commit ``version``, raising ``ConcurrentWriteError`` if another job already committed that version number."""
    if not table_dir.publish_text(
        _version_file_path(version.number), json.dumps(asdict(version))
    ):
        raise ConcurrentWriteError(
            f"another job wrote version {version.number} of {table_dir.path}"
        )
    if version.number and version.number % VERSIONS_PER_HINT == 0:
        table_dir.write_text(VERSION_HINT_PATH, f"{version.number:08d}")
