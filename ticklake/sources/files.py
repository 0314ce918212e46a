"""Folder operations on any file system accessible to the Spark session."""

import uuid
from collections.abc import Sequence
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

# Skip _SUCCESS and .crc files: writes are committed by rename, and Parquet pages have their own checksums.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


class Folder:
    """A path on a Hadoop file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @property
    def _location(self) -> JavaObject:
        return _java_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._location)

    def file_size(self) -> int | None:
        """Return the size in bytes if the path is a file, otherwise None."""
        status = self._system.getFileStatus(self._location) if self.exists() else None
        return status.getLen() if status and status.isFile() else None

    def names(self, prefix: str = "") -> list[str]:
        """List entry names that start with ``prefix``, with the prefix removed. Empty if the folder is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        statuses = self._system.listStatus(self._location)
        paths = _java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            _java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        names = [path.rpartition("/")[2] for path in listing.split("\n") if path]
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._location)

    def scratch(self, name: str) -> "ScratchFolder":
        """Create a uniquely named scratch subfolder."""
        return ScratchFolder(self, name)


class ScratchFolder(Folder):
    """A staging folder created by this process. Only scratch folders can be moved or deleted."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}-{uuid.uuid4().hex}")
        self.create()

    def write(
        self, df: DataFrame, file_format: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a DataFrame to the folder."""
        df.write.save(
            self.path, file_format, "append", list(partition_by), **_WRITE_OPTIONS
        )

    def write_parquet(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to the folder as Parquet."""
        self.write(df, "parquet", partition_by)

    def publish_as(self, target: Folder) -> None:
        """Atomically rename the folder to ``target`` so that readers never see partial output."""
        self._rename(self, target)
        self.path = target.path

    def publish_part(self, name: str, parent: Folder) -> None:
        """Atomically move the subfolder ``name`` into ``parent``."""
        self._rename(self / name, parent / name)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._system.deleteOnExit(self._location)

    def _rename(self, source: Folder, target: Folder) -> None:
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(
            source._location, target._location
        ):
            raise FileExistsError(
                f"cannot publish {target.path}: is another job writing there?"
            )
