"""Sinks: Parquet and CSV writers that refuse to overwrite their own input.

Spark empties an ``overwrite`` target before the job reads its input, so
writing over a folder the plan reads destroys the data.  Every writer here
checks the target against the plan's input files and any extra paths given.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from widewright.session import file_system

# CSV options that keep every value on a write/read round trip.  Writing:
# NULL is an unquoted empty field, empty text a quoted one (""), nothing is
# trimmed, quotes are doubled.  Reading: only an unquoted empty field is
# NULL (the parser reports it as the sentinel below), a quoted empty field
# stays empty text, and quoted line breaks belong to the value.  A value
# equal to the sentinel itself would read back as NULL.
LOSSLESS_CSV_WRITE = {
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
LOSSLESS_CSV_READ = {
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\u0000NULL\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

OPEN_FILES = 16  # that one task of a partitioned write fills at a time
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class OverwriteOfInputError(ValueError):
    """Raised when a write would replace a location that the job reads."""


def _qualified(df: DataFrame, path: str) -> str:
    """The full location of ``path``, with the scheme and authority that its file system gives it."""
    try:
        files, location = file_system(df.sparkSession, path)
        location = files.makeQualified(location)
    except Py4JJavaError:  # no connector for this scheme: the path can only be compared as written
        location = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    text = location.toString()
    scheme, colon, rest = text.partition(":/")
    return scheme + colon + os.path.normpath("/" + rest.lstrip("/")) if colon else os.path.normpath(text)


def _read_roots(df: DataFrame) -> list[str]:
    """The files or folders that the plan of ``df`` was told to read, not the files within them."""
    leaves, roots = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(j).toString() for j in range(paths.size())]
    return roots


def _overlaps(a: str, b: str) -> bool:
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def guard_overwrite(df: DataFrame, target: str, inputs: Iterable[str] = ()) -> None:
    """Fail when ``target`` contains, or lies inside, any input of ``df`` or of ``inputs``.

    Locations are compared once their file system has qualified them, so the
    same folder is recognised with and without its scheme.  Callers pass
    locations that the plan doesn't show, such as those behind a checkpoint, as
    ``inputs``.
    """
    t = _qualified(df, target)
    for src in [*inputs, *_read_roots(df)]:
        if _overlaps(t, _qualified(df, src)):
            raise OverwriteOfInputError(f"refusing to write {target}: the job reads {src}")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "error",
    *,
    partition_by: Sequence[str] = (),
    inputs: Iterable[str] = (),
) -> None:
    """Write ``df`` as Parquet; ``mode`` is error, overwrite, append or ignore.

    With ``partition_by`` a task keeps up to ``OPEN_FILES`` folders' files open
    at once, so its rows are sorted by folder only where there are more.
    """
    if mode == "overwrite":
        guard_overwrite(df, path, inputs)
    writer = df.write.mode(mode)
    if not partition_by:
        writer.parquet(path)
        return
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, max(OPEN_FILES, int(before)))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(_OPEN_FILES_SETTING, before)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "error",
    *,
    header: bool = True,
    lossless: bool = False,
    partition_by: Sequence[str] = (),
    inputs: Iterable[str] = (),
    **options: str,
) -> None:
    """Write ``df`` as CSV part files, each with a header line when ``header``.

    ``lossless=True`` keeps NULL apart from empty text and keeps white space,
    quotes and line breaks; read such files with ``read_csv(..., lossless=True)``.
    """
    if mode == "overwrite":
        guard_overwrite(df, path, inputs)
    writer = df.write.mode(mode).option("header", header)
    if lossless:
        writer = writer.options(**LOSSLESS_CSV_WRITE)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
