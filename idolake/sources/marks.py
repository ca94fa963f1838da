"""Marks that declare a written folder finished, in one step that readers see whole or not at all."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Make ``path`` unless it exists."""
    folder, files = _folder(spark, path)
    files.mkdirs(folder)


def read_marks(spark: SparkSession, path: str) -> dict[int, str]:
    """The name marked under each number in the folder ``path``, by number."""
    folder, files = _folder(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    marks = (n.partition("-") for n in names if not n.startswith((".", "_")))
    return dict(sorted((int(number), name) for number, _, name in marks))


def set_mark(spark: SparkSession, path: str, number: int, name: str) -> None:
    """Mark ``name`` under ``number``; fails if that mark exists."""
    mark, files = _folder(spark, f"{path}/{number}-{name}")
    files.create(mark, False).close()
