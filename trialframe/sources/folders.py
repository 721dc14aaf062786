"""Hadoop file system paths and atomic publishing of output directories."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


class FileSystemPath:
    """A file or directory, accessed through the same Hadoop file system that Spark uses to read and write it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> FileSystemPath:
        return FileSystemPath(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def files(self) -> DataFrame:
        """Recursively list each data file's ``path`` and ``stamp``, a hash of its path, size and modification time."""
        files_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(str(self))
        )
        return files_df.select(
            "path", xxhash64("path", "length", "modificationTime").alias("stamp")
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when any data file is added, removed or rewritten."""
        count, digest = self.files().agg(F.count("*"), F.hex(bit_xor("stamp"))).first()
        return f"{self}: {count} files, {digest}"

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to the file, which must not already exist."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: FileSystemPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def aside(self, sibling_dir: str) -> FileSystemPath:
        """Return a unique path for a copy of this entry under the sibling directory ``sibling_dir``."""
        unique_name = f"{self._path.getName()}-{uuid.uuid4().hex}"
        return FileSystemPath(
            self._spark,
            f"{self._path.getParent().toString()}/{sibling_dir}/{unique_name}",
        )


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[FileSystemPath]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds.

    This ensures ``path`` never holds partial output or a mix of two runs. Nothing is deleted: a rerun archives the
    previous output in the sibling directory ``_replaced`` for auditing. Requires atomic renames and a single writer
    per path at a time. If the final rename fails, the previous output is restored. The path is left empty only if
    the process is killed between the two renames, and then stays empty until the job is rerun.
    """
    target = FileSystemPath(spark, path)
    staging_path = target.aside("_drafts")
    yield staging_path
    backup_path = target.aside("_replaced")
    if target.exists():
        target.move_to(backup_path)
    try:
        staging_path.move_to(target)
    except BaseException:
        if backup_path.exists() and not target.exists():
            backup_path.move_to(target)
        raise
