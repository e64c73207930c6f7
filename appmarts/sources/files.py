"""Directory utilities and a JSON commit log for any file system that Spark supports."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Run ID appended to directories created by this process. Only those directories may be deleted.
_RUN = uuid.uuid4().hex[:16]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files in a directory as sorted relative paths."""
    fs, path = _resolve(spark, folder)
    file_paths = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory():
            file_paths += [
                f"{name}/{child}" for child in list_files(spark, f"{folder}/{name}")
            ]
        else:
            file_paths.append(name)
    return sorted(file_paths)


def new_folder_path(parent: str, prefix: str) -> str:
    """Generate a unique directory path, tagged with the run ID so this run can delete it."""
    return f"{parent}/{prefix}{uuid.uuid4().hex[:16]}{_RUN}"


def delete_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a directory if this run named it via ``new_folder_path``. Return True if deleted."""
    fs, path = _resolve(spark, folder)
    return folder.endswith(_RUN) and fs.delete(path, True)


def move(spark: SparkSession, folder: str, to: str) -> None:
    """Rename a directory. The destination must not exist."""
    (fs, source), (_, target) = _resolve(spark, folder), _resolve(spark, to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{folder} cannot be moved to {to}")


class Journal:
    """A commit log of versioned JSON records, where the latest record is the current state.

    A record is assigned a version only after it is fully written. The log assumes a single writer
    and rejects a commit if another writer has committed in the meantime. Conflict detection is
    guaranteed only where renaming to an existing path fails, as on HDFS. On object stores and
    local disks, two concurrent writers can both pass the check, and the last write wins.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        record_files = [
            name for name in list_names(spark, folder) if name.endswith(".json")
        ]
        self._last = int(record_files[-1].removesuffix(".json")) if record_files else 0

    def latest(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        if not self._last:
            return None
        fs, path = self._record(self._last)
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def add(self, record: dict) -> None:
        """Commit ``record`` as the next version."""
        fs, temp_path = _resolve(self.spark, f"{self.folder}/{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(record).encode())
        _, final_path = self._record(self._last + 1)
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise FileExistsError(
                f"another job has written to {self.folder} in the meantime"
            )
        self._last += 1

    def _record(self, number: int):
        return _resolve(self.spark, f"{self.folder}/{number:010d}.json")


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
