"""File operations not covered by Spark's readers and writers, for any Hadoop file system."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_and_count(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write a new Parquet folder and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()
        self._claimed: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_of(self / name))

    def has_file(self, name: str) -> bool:
        return self._fs.isFile(self._path_of(self / name))

    def depth(self) -> int:
        """Return the folder's depth relative to the file system root."""
        return self._path_of(self.path).depth()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        hadoop_path = self._path_of(self.path)
        if not self._fs.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path_of(self.path)).getLength()

    def make(self, name: str) -> str:
        self._fs.mkdirs(self._path_of(self / name))
        return self / name

    def claim(self, name: str) -> str:
        """Claim an unused name and return its path, for the caller to create and maybe `release`."""
        if self.has(name):
            raise FileExistsError(self / name)
        self._claimed.add(name)
        return self / name

    def release(self, name: str) -> None:
        """Delete an entry only if this instance claimed it."""
        if name in self._claimed:
            self._fs.delete(self._path_of(self / name), True)
            self._claimed.remove(name)

    def hand_over(self, name: str, path: str) -> bool:
        """Move an entry claimed by this instance to an unused `path`. Return True on success."""
        target_folder = Folder(self.spark, path)
        target = self._path_of(target_folder.path)
        is_same_fs = self._fs.getUri().equals(target_folder._fs.getUri())
        if name not in self._claimed or not is_same_fs or self._fs.exists(target):
            return False
        self._fs.mkdirs(target.getParent())
        try:
            return self._fs.rename(self._path_of(self / name), target)
        except Py4JJavaError:
            # Renames can fail across mount points or encryption zones within one file system.
            return False

    def touch(self, name: str) -> None:
        self._fs.create(self._path_of(self / name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file under a temporary name that Spark ignores, then rename it into place."""
        stream = self._fs.create(self._path_of(self / f"_{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"_{name}", name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising OSError if the target exists or the rename fails."""
        source = self._path_of(self / old_name)
        target = self._path_of(self / new_name)
        if self.has(new_name) or not self._fs.rename(source, target):
            raise OSError(f"could not create {self / new_name}")
