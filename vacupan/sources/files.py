"""Files and folders through the session's Hadoop client, so that any store works.

Only names and small texts pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop(spark: SparkSession, path: str):
    """The path and its file system, as the session's Hadoop client sees them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    found, files = hadoop(spark, path)
    return files.exists(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    found, files = hadoop(spark, path)
    out = files.create(found, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def move_file(spark: SparkSession, source: str, target: str, replace: bool) -> None:
    """Move a file; an existing target is replaced or makes the move fail."""
    jvm = spark._jvm
    option = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE if replace else option.NONE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark._jsc.hadoopConfiguration()).rename(
        hadoop(spark, source)[0], hadoop(spark, target)[0], options)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it, where missing."""
    found, files = hadoop(spark, path)
    files.mkdirs(found)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made, with what is in it."""
    found, files = hadoop(spark, path)
    files.delete(found, True)


def list_files(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Paths of the files in ``folder`` whose names begin with ``prefix``."""
    found, files = hadoop(spark, folder)
    return [path for status in files.listStatus(found) if status.isFile()
            and (path := status.getPath().toString()).rsplit("/", 1)[1].startswith(prefix)]


def _joining(files):
    """The file system that can join files: below checksums, on a local disk."""
    return files.getRawFileSystem() if files.getUri().getScheme() == "file" else files


def can_join_files(spark: SparkSession, path: str) -> bool:
    """Whether the store at ``path`` can join files into one."""
    found, files = hadoop(spark, path)
    return _joining(files).hasPathCapability(found, "fs.capability.paths.concat")


def join_files(spark: SparkSession, parts: list[str], target: str) -> None:
    """Join ``parts``, in the folder of the new file ``target``, in this order."""
    found, files = hadoop(spark, target)
    files = _joining(files)
    files.create(found, True).close()
    paths = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        paths[i] = hadoop(spark, part)[0]
    files.concat(found, paths)
