"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> str:
    """Create a small file and return its qualified path. Fail if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(content)
    return qualify_path(spark, path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to ``target`` on the same file system."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, path)[1], target_path):
        raise OSError(f"{path} could not be renamed to {target}.")


def create_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet to a new ``path`` via a staging folder, so partial output is never visible."""
    spark = df.sparkSession
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    staging_path = f"{hadoop_path.getParent().toString()}/draft-{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    if not file_system.rename(resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"{staging_path} could not be renamed to {path}.")
