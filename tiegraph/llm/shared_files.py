"""Byte access from tasks to files in a folder all machines share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

READS_A_TASK = 64          # at most, however large the table


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (file, hdfs, s3, gs) and the path within it."""
    if re.match(r"(file:)?/", path):
        return fs.LocalFileSystem(), "/" + re.sub(r"^(file:)?/+", "", path)
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A file name no other task or attempt uses, its file system and its full path.

    A repeated attempt writes its own file; whoever reads the folder uses only the names
    that the finished tasks returned."""
    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, system, f"{root.rstrip('/')}/{name}"


def dealt_reads(places: DataFrame) -> DataFrame:
    """``places``, small rows that each cause a large read, dealt evenly over many tasks.

    Their own bytes say nothing about the work, so the number of tasks is set here: it grows with
    the rows, and keeps every core busy once there are enough of them."""
    rows, cores = places.count(), places.sparkSession.sparkContext.defaultParallelism
    return places.repartition(max(1, min(rows, 4 * cores), -(-rows // READS_A_TASK)))
