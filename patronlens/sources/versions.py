"""Versioned output directories with atomic commits.

Spark's overwrite mode deletes the old output before the new one exists, so an interrupted job leaves
nothing to read. Here every write goes to the next numbered subdirectory and becomes visible only once its
commit marker exists. Older versions are never modified. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from patronlens.sources.files import Files

PUBLISH_MARKER = "_PUBLISHED"


class VersionedFolder:
    """A directory of numbered versions: ``v000001``, ``v000002`` and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.files = Files(spark)

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.files.children(self.path)
            if re.fullmatch("v[0-9]{6,}", name)
        )

    def _version(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def newest_first(self) -> Iterator[str]:
        """Yield the paths of the committed versions, newest first."""
        for number in reversed(self._numbers()):
            if self.files.exists(f"{self._version(number)}/{PUBLISH_MARKER}"):
                yield self._version(number)

    def current(self) -> str | None:
        """Return the path of the latest committed version, or ``None`` if there is none."""
        return next(self.newest_first(), None)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block succeeds."""
        version_path = self._version(max(self._numbers(), default=0) + 1)
        yield version_path
        self.files.create(f"{version_path}/{PUBLISH_MARKER}")
