"""Versioned folders, where each write adds a numbered version instead of overwriting.

A version is visible only once marked complete, so an interrupted job leaves the last one current.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fraudlens.sources.filesystem import Location, ManagedFolder

_COMPLETE = "_COMPLETE"


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name) for name in Location(spark, folder).names() if name.isdecimal()
    )


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create the next version in `folder`, yield its path, and mark it complete on success."""
    path = f"{folder}/{max(_list_versions(spark, folder), default=0) + 1}"
    version_folder = ManagedFolder(spark, path)
    yield path
    version_folder.add_empty_file(_COMPLETE)


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version, or `folder` itself if there is none."""
    paths = (
        f"{folder}/{version}" for version in reversed(_list_versions(spark, folder))
    )
    return next(
        (path for path in paths if Location(spark, f"{path}/{_COMPLETE}").exists()),
        folder,
    )
