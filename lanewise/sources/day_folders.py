"""Crash-safe changes to a table's day partitions.

New rows are staged in the table's ``_pending`` directory. Writing a plan file next to them commits the
change, which is then applied by renaming whole directories, so its cost does not grow with the
number of files. Any later run can complete the change given only the table path.

Nothing is deleted. A completed change moves to ``_done`` along with the partitions it replaced, where it
serves as the load's commit record until the table's owner expires it.
"""

import datetime
import json
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from itertools import islice

from lanewise.schema import DATE_PARTS
from lanewise.sources.filesystem import Folder

_PENDING = "_pending"
_DONE = "_done"
_PLAN = "plan.json"
_LOAD_PREFIX = "load-"
# Spark's partition directory value for null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def encode_load_id(load_id: str) -> str:
    """Encode a load ID using only path-safe characters."""
    return re.sub(r"[^A-Za-z0-9-]", lambda match: f"_{ord(match[0]):x}_", load_id)


def day_partition_path(day: datetime.date | None) -> str:
    """Return the relative partition path for a date, or the null partition's path for None."""
    return "/".join(
        f"{part}={getattr(day, part, _NULL_PARTITION)}" for part in DATE_PARTS
    )


def list_day_partitions(table: Folder) -> list[datetime.date | None]:
    """Return the sorted partition dates, with None last for the null partition."""
    partition_values = (
        re.findall(r"=(\d+)", path) for path in table.paths("year=*/month=*/day=*")
    )
    days = [
        datetime.date(*map(int, values)) if values else None
        for values in partition_values
    ]
    return sorted(days, key=lambda day: day or datetime.date.max)


def day_of(path: str) -> datetime.date | None:
    """Parse the partition date from a data file path, or return None if it has no valid date."""
    try:
        *_, parts = re.findall(r"/year=([^/]+)/month=([^/]+)/day=([^/]+)", path)
        return datetime.date(*map(int, parts))
    except ValueError:
        return None


def load_of(path: str) -> str | None:
    """Return a data file's load directory name, or None if it is not part of an appended load."""
    parent = path.split("/")[-2]
    return parent if parent.startswith(_LOAD_PREFIX) else None


def _list_pending_changes(table: Folder) -> list[str]:
    """Return the names of changes that are committed but not fully applied."""
    pending_dir = table / _PENDING
    return [name for name in pending_dir.names() if pending_dir.has(f"{name}/{_PLAN}")]


def list_pending_loads(table: Folder) -> list[str]:
    """Return the names of committed loads that may be only partially applied."""
    return [
        name for name in _list_pending_changes(table) if name.startswith(_LOAD_PREFIX)
    ]


def finish_pending_changes(table: Folder) -> None:
    """Complete any committed changes left by an interrupted run."""
    for name in _list_pending_changes(table):
        Change(table, name).finish()


class Change:
    """A single change to a table. Callers write its new rows to ``staged``, partitioned by day."""

    def __init__(self, table: Folder, name: str):
        self._table, self.name = table, name
        self.folder = table / f"{_PENDING}/{name}"
        self.staged = self.folder / "new"

    @classmethod
    def load(cls, table: Folder, load_id: str) -> "Change":
        """Create an append, which adds a subdirectory to each affected partition. Retries map to the same change."""
        return cls(table, _LOAD_PREFIX + encode_load_id(load_id))

    @classmethod
    def swap(cls, table: Folder) -> "Change":
        """Create a change that replaces partitions."""
        return cls(table, f"swap-{uuid.uuid4().hex}")

    def is_committed(self) -> bool:
        """Return True if the change is committed, whether or not it has been applied."""
        return self.folder.has(_PLAN) or self._table.has(f"{_DONE}/{self.name}")

    def commit(
        self,
        replaced_paths: Sequence[str] = (),
        loads_read: Collection[str] | None = None,
        also: Sequence[tuple[Folder, Folder]] = (),
    ) -> None:
        """Commit a plan to add the staged rows, move out ``replaced_paths`` and run the extra renames in ``also``.

        If ``loads_read`` is given, any other load in those partitions arrived after the read and is preserved.
        """
        if not self.is_committed():
            plan = {
                "replaced": list(replaced_paths),
                "loads_read": None if loads_read is None else sorted(loads_read),
                "also": [[folder.address() for folder in rename] for rename in also],
            }
            self.folder.write(_PLAN, json.dumps(plan).encode())

    def finish(self, max_steps: int | None = None) -> None:
        """Apply a committed change, stopping after ``max_steps`` renames if given."""
        if self.folder.has(_PLAN):
            for source, target in islice(self._renames(), max_steps):
                source.move_to(target)

    def _renames(self) -> Iterator[tuple[Folder, Folder]]:
        """Yield the remaining (source, target) renames. Each must be applied before the next is requested."""
        plan = json.loads(self.folder.read(_PLAN))
        for source, target in (
            map(self._table.elsewhere, rename) for rename in plan["also"]
        ):
            if source.exists():
                yield source, target
        for path in plan["replaced"]:
            live_dir = self._table / path
            backup_dir = self.folder / f"old/{path}"
            if not backup_dir.exists():
                live_dir.create()
                yield live_dir, backup_dir
            yield from self._arrivals(path)
            if plan["loads_read"] is not None:
                for name in set(backup_dir.paths(f"{_LOAD_PREFIX}*")) - set(
                    plan["loads_read"]
                ):
                    yield backup_dir / name, live_dir / name
        for year_path in self.staged.paths("year=*"):
            yield from self._arrivals(year_path)
        yield self.folder, self._table / f"{_DONE}/{self.name}"

    def _arrivals(self, path: str) -> Iterator[tuple[Folder, Folder]]:
        staging_dir = self.staged / path
        live_dir = self._table / path
        if not staging_dir.exists():
            return
        if not live_dir.exists() and not self.name.startswith(_LOAD_PREFIX):
            yield staging_dir, live_dir
        elif "day=" in path:
            yield staging_dir, live_dir / self.name
        else:
            for name in staging_dir.names():
                yield from self._arrivals(f"{path}/{name}")
