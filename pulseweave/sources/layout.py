"""Resolves where a table's data is stored within its folder.

Tables overwritten by batch jobs keep each snapshot in a numbered version folder. Batch reads, streams and appends
all resolve the live version here, so a running monitor can use versioned and unversioned tables alike.
"""

import re

from pyspark.sql import SparkSession

from pulseweave.sources.filesystem import Folder

VERSION_PATTERN = re.compile(r"(\d{9})-(full|changes)")


class LayoutError(ValueError):
    """Raised when a folder's layout would cause the job to miss or duplicate rows."""


def is_versioned(folder: Folder) -> bool:
    """Return whether the folder contains table versions."""
    return folder.holds("[0-9]*-{full,changes}")


def list_versions(folder: Folder) -> list[str]:
    """List all version folder names, oldest first. Raise ``LayoutError`` on any other non-hidden entry."""
    visible_names = [name for name in folder.names() if not name.startswith(("_", "."))]
    if unexpected_name := next(
        (name for name in visible_names if not VERSION_PATTERN.fullmatch(name)), None
    ):
        raise LayoutError(
            f"{folder.path} holds {unexpected_name}, which a version of the table would hide"
        )
    return visible_names


def live_versions(folder: Folder) -> list[str]:
    """Return the committed versions, newest first, back to and including the latest full snapshot."""
    versions = []
    for name in reversed(list_versions(folder)):
        if (folder / f"{name}/_SUCCESS").exists():
            versions.append(name)
            if name.endswith("full"):
                break
    return versions


def resolve_current_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder for reads and appends: the live version if the table is versioned, otherwise ``path``."""
    folder = Folder(spark, path)
    if not is_versioned(folder):
        return folder
    versions = live_versions(folder)
    if len(versions) != 1:
        raise LayoutError(
            f"{path} has no single complete version to read from or add to"
        )
    return folder / versions[0]
