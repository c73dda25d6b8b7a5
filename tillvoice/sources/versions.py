"""Versioned manifests that list a table's data directories.

Each manifest is a small, numbered file written after the directories it references, so the storage layer only needs
atomic single-file writes. A directory left partially written by a crash is in no manifest and is never read.
"""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass

from tillvoice.sources.files import Folder


@dataclass(frozen=True)
class Part:
    """A manifest entry: a data directory, the batch that wrote it, and its size in bytes."""

    path: str
    batch: str
    size: int


@dataclass(frozen=True)
class Version:
    """A table snapshot: its parts, the highest ID ever stored, and its catalog names."""

    number: int = -1
    parts: tuple[Part, ...] = ()
    last_id: int | None = None
    names: tuple[str, ...] = ()

    def save(self, table: Folder) -> None:
        """Commit this as the table's latest version. Fails if the version number already exists."""
        _version_file(table, self.number).write_bytes(json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, table: Folder, number: int | None = None) -> "Version":
        """Load a version by number, defaulting to the latest. Version -1 is the empty state before table creation."""
        number = _count_versions(table) - 1 if number is None else number
        if number < 0:
            return cls()
        data = json.loads(_version_file(table, number).read_bytes())
        return cls(
            number,
            tuple(Part(**part) for part in data["parts"]),
            data["last_id"],
            tuple(data["names"]),
        )


def _version_file(table: Folder, number: int) -> Folder:
    return table / f"_versions/{number:09d}"


def _count_versions(table: Folder) -> int:
    """Count versions using exponential search, which relies on version numbers being contiguous."""
    limit = 1
    while _version_file(table, limit - 1).exists():
        limit *= 2
    return bisect_left(
        range(limit - 1),
        True,
        lo=limit // 2,
        key=lambda number: not _version_file(table, number).exists(),
    )
