"""Directory operations via the Hadoop FileSystem API, for any storage that Spark can write to."""

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within one file system. The target must not exist."""
    (fs, source), (_, target) = get_fs_and_path(spark, path), get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target):
        raise FileExistsError(f"{new_path} already exists")
    if not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of an existing path after resolving any mount points."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and subdirectories in `folder`."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
