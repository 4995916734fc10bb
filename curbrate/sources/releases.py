"""Versioned outputs that expose the latest release to downstream tools at a stable path.

A release is written to `release=<n>` and marked complete. Only then is the previous release moved
from `current` back to its numbered directory and the new one promoted to `current`. A failed write
therefore doesn't affect readers, and older releases remain readable next to the stable path. Each
output supports a single writer.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from curbrate.files import Location


class Releases:
    """Manages the releases under `path`. `current` is the path of the latest, `<path>/current`."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._current = self._root / "current"
        self._written: set[int] = set()
        self.current = self._current.path

    def current_number(self) -> int | None:
        """Return the number of the current release, or None if there isn't one."""
        return next(map(int, self._current.values(".release")), None)

    def stored(self) -> list[int]:
        """Return the numbers of all complete releases in ascending order."""
        folders = [self._current, *map(self._folder, self._root.values("release"))]
        return sorted(
            int(number) for folder in folders for number in folder.values(".release")
        )

    def publish(
        self, write_fn: Callable[[str], None], number: int | None = None
    ) -> None:
        """Call `write_fn` on a new directory and publish it as release `number` (default: next).

        This is a no-op unless `number` is greater than the current release number. Raises
        `FileExistsError` if `path` contains unrelated entries, such as another application's files.
        """
        self._refuse_strangers()
        self._show_newest()
        latest = self.current_number()
        number = (latest or 0) + 1 if number is None else number
        if latest is None or number > latest:
            folder = self._folder(number)
            folder.set_aside()
            write_fn(folder.path)
            (folder / f".release={number}").write_text("")
            self._written.add(number)
            self._show_newest()

    def expire(self, retain: int) -> list[int]:
        """Delete releases older than the latest `retain` that were published by this instance.

        Returns the numbers of expired releases from other writers, which are left in place.
        """
        if retain < 1:
            raise ValueError("the newest release must be retained")
        expired = self.stored()[:-retain]
        for number in self._written.intersection(expired):
            self._folder(number).remove()
        return [number for number in expired if number not in self._written]

    def _show_newest(self) -> None:
        """Promote the latest release to `current`. Also completes an interrupted promotion."""
        current = self.current_number()
        latest = max(self.stored(), default=None)
        if current != latest:
            if current is not None:
                self._current.move_to(self._folder(current))
            self._folder(latest).move_to(self._current)

    def _refuse_strangers(self) -> None:
        for name in self._root.names():
            is_current = name == "current" and self.current_number() is not None
            if not (is_current or name.startswith(("release=", "_unfinished-"))):
                raise FileExistsError(
                    f"{self._root.path} holds {name!r}, which is no release"
                )

    def _folder(self, number: int | str) -> Location:
        return self._root / f"release={number}"
