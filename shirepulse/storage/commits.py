"""A commit log of numbered JSON files that record which Parquet folders make up a table::

    <root>/v00000007/*.parquet
    <root>/_commits/00000006.json

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write goes to a new folder
and becomes visible once a commit references it. An interrupted job therefore leaves the previous version intact, and
a job can read the table it overwrites. Only one writer at a time is supported, and old folders are never deleted.
"""

import json
from bisect import bisect_left
from itertools import count

from shirepulse.storage import files


class CommitLog:
    """The commit log under ``root``. Commit ids are contiguous, so the latest is found without a directory listing."""

    def __init__(self, root: str) -> None:
        self.root = root

    def _path(self, commit_id: int) -> str:
        return files.join(self.root, "_commits", f"{commit_id:08d}.json")

    def _length(self) -> int:
        def is_missing(commit_id: int) -> bool:
            return not files.exists(self._path(commit_id))

        upper_bound = next(
            filter(is_missing, (2**exponent - 1 for exponent in count()))
        )
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def latest(self) -> dict | None:
        """Return the latest commit, or ``None`` if the log is empty."""
        num_commits = self._length()
        return (
            json.loads(files.read(self._path(num_commits - 1))) if num_commits else None
        )

    def add(self, commit: dict) -> None:
        """Append a commit to the log."""
        files.write(self._path(self._length()), json.dumps(commit).encode())

    def unused_version(self) -> str:
        """Return an unused version folder name for the next write."""
        candidates = (f"v{number:08d}" for number in count(self._length() + 1))
        return next(
            name for name in candidates if not files.exists(files.join(self.root, name))
        )
