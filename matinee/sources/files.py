"""File utilities that use the Hadoop FileSystem API to work on any storage Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, length and modification time of every data file at or under ``paths``.

    The work runs on the executors and reads only file metadata, so it is cheap even for large tables.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digests_df = files_df.selectExpr(
        "cast(xxhash64(path, length, modificationTime) AS decimal(20)) AS digest"
    )
    return str(
        digests_df.coalesce(spark.sparkContext.defaultParallelism)
        .groupBy()
        .sum("digest")
        .first()[0]
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


class TempFolder:
    """A new temporary folder with a random name. These are the only paths the library deletes.

    The folder is deleted when the Spark application exits, or earlier by calling :meth:`remove`.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/matinee-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
