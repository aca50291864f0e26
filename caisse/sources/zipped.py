"""CSV members inside many zip archives, read in parallel.

Spark lists the archives and deals them to tasks by size.  A task streams
through its archives, unpacking the named member piece by piece, so neither an
archive nor a member need fit into memory.  The lines are then parsed and
validated by Spark exactly like plain CSV extracts.  An archive without the
member contributes nothing; an archive that is not a valid zip fails the read.
"""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Callable
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from caisse.sources.csv import strict_lines

LINE_SCHEMA = "file string, line_no long, text string"
LINES_AT_A_TIME = 20_000


def open_archive(path: str) -> BinaryIO:
    """A file of any store that Arrow reads (local, HDFS, S3, GCS), open for reading at any place."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    store, inside = fs.FileSystem.from_uri(path)
    return store.open_input_file(inside)


def member_lines(spark: SparkSession, archives: str, member: str,
                 opened: Callable[[str], BinaryIO] = open_archive) -> DataFrame:
    """Text lines of ``member`` in every archive matching ``archives``.

    ``opened`` opens an archive by its path; it runs on the executors.
    """
    # Without the column ``content`` Spark reads no file, only the listing.
    paths = spark.read.format("binaryFile").load(archives).select("path")

    def unzip(batches):
        for path in itertools.chain.from_iterable(pdf["path"] for pdf in batches):
            with opened(path) as archive, zipfile.ZipFile(archive) as zf:
                if member in zf.namelist():
                    yield from pieces(f"{path}!{member}", zf.open(member))

    def pieces(name, member_file):
        # Only newlines end a line; item names may hold other separators.
        with io.TextIOWrapper(member_file, "utf-8", newline="\n") as text:
            first = 1
            while lines := [s.removesuffix("\n").removesuffix("\r")
                            for s in itertools.islice(text, LINES_AT_A_TIME)]:
                yield pd.DataFrame({"file": name, "line_no": range(first, first + len(lines)),
                                    "text": lines})
                first += len(lines)

    return paths.mapInPandas(unzip, LINE_SCHEMA)


def zip_csv_scan(spark: SparkSession, archives: str, member: str, fields) -> DataFrame:
    """Typed rows of a CSV member of many archives; any invalid line fails
    the read, as for a plain typed scan."""
    return strict_lines(member_lines(spark, archives, member), fields)
