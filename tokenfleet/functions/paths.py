"""Column expressions over slash-separated file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(path: Column) -> Column:
    """The file name: text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_folder(path: Column) -> Column:
    """The folder holding the file: text before the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def folder_name(path: Column) -> Column:
    """Name of the folder holding the file."""
    return last_segment(parent_folder(path))


def node_name(path: Column) -> Column:
    """Name of the grandparent folder of a node database file (``.../<node>/<sub>/tokens.db``)."""
    return F.try_element_at(F.split(path, "/"), F.lit(-3))


def ancestor_folders(path: Column, levels: int = 10) -> Column:
    """The file's folder, its parent and so on up to ``levels`` entries, nearest first, stopping after the root.

    Returned as an array of ``struct(level, folder)``; the root folder is the empty string, so the store
    candidate built from it is ``'/.ipfs'``.
    """
    parts = F.split(path, "/")
    n = F.size(parts)
    # Folder at level k keeps the first (n - 1 - k) parts; level 0 is the file's own folder.
    return F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(levels - 1)),
            lambda k: F.struct(k.alias("level"),
                               F.when(n - 1 - k >= 1, F.array_join(F.slice(parts, 1, n - 1 - k), "/")).alias("folder")),
        ),
        lambda s: s["folder"].isNotNull(),
    )
