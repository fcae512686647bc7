"""Directory operations using the Hadoop FileSystem API and Spark's Hadoop configuration."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, folder: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``folder``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def get_qualified_path(spark: SparkSession, folder: str) -> str:
    """Return the path with its scheme and authority, in the format Spark uses for file paths."""
    return resolve_hadoop_path(spark, folder)[1].toString()


def exists(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory exists."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    return filesystem.exists(path)


def create(spark: SparkSession, folder: str) -> None:
    """Create the directory and its parents if they don't exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if not filesystem.mkdirs(path):
        raise OSError(f"The folder {folder} could not be created")


def rename(spark: SparkSession, folder: str, new_name: str) -> None:
    """Rename a directory. The target path must be unused and its parent must exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    target_path = resolve_hadoop_path(spark, new_name)[1]
    if filesystem.exists(target_path) or not filesystem.rename(path, target_path):
        raise OSError(f"The folder {folder} could not be renamed to {new_name}")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the immediate subdirectory names, or an empty list if ``folder`` doesn't exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [
        status.getPath().getName()
        for status in filesystem.listStatus(path)
        if status.isDirectory()
    ]
