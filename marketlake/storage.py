"""Shared storage utilities, including job scratch space under the checkpoint directory."""

import copy
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from marketlake.session import get_parallelism, is_local_mode, apply_conf_defaults

Location = str | os.PathLike

# Writer options that stop Hadoop from putting a hidden checksum file beside each file on a local or
# mounted disk. Parquet pages carry their own checksums.
NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.path = os.fspath(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._here = self._hadoop_path(self.path)
        self._files = self._here.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._here = f"{self.path}/{name}", self._entry(name)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._here).toString()

    def create(self) -> None:
        self._files.mkdirs(self._here)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._here):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._here)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as ``day=*/part-*``."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        matches = self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches or []
        ]

    def is_file(self) -> bool:
        """Return whether the path refers to a file."""
        return self._files.isFile(self._here)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the directory."""
        self.write_text(marker, "")

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._entry(name))) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        """Return the contents of a small file, or an empty string if it doesn't exist."""
        if not self.has(name):
            return ""
        with closing(self._files.open(self._entry(name))) as file:
            return file.readAllBytes().decode()

    def change_mark(self, old_name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(old_name), self._entry(new_name)):
            raise OSError(
                f"could not change the marker {old_name} of {self.path} to {new_name}"
            )

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Move a possibly nested entry under ``target``. The destination must not already exist."""
        source = self._entry(name)
        destination = target._entry(new_name or name)
        if not self._files.exists(parent := destination.getParent()):
            self._files.mkdirs(parent)
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a randomly named staging subdirectory and delete it if the block succeeds.

        It is kept on failure, because a restart may need its contents.
        """
        staging_dir = self / uuid.uuid4().hex
        staging_dir.create()
        yield staging_dir
        self._files.delete(staging_dir._here, True)

    def _entry(self, name: str):
        return self._hadoop_path(self._here, name)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow file system and path for use in Python tasks."""
    if uri.startswith("/"):
        return FileSystem.from_uri(uri)
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", uri), safe=":/@"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a session that runs in one process may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/marketlake/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet under the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and enables column pruning
    in downstream steps.
    """
    spark = df.sparkSession
    location = new_scratch_location(spark, prefix)
    df.write.options(**NO_CHECKSUM_FILE_OPTIONS).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def quick_listing(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to list up to 100 paths on the driver, and more with one task per core."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    with apply_conf_defaults(
        spark,
        {f"{prefix}.threshold": 100, f"{prefix}.parallelism": get_parallelism(spark)},
    ):
        yield


@contextmanager
def wide_writing(spark: SparkSession) -> Iterator[None]:
    """Preserve parallelism when writing many small files.

    Per-file overhead dominates such writes, so coalescing shuffle partitions by size would
    leave a single task writing hundreds of files.
    """
    with apply_conf_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    ):
        yield
