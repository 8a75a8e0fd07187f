"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    if not len(paths):
        return []
    # Fetch all paths as one "{a,b}" string. A Py4J call per entry would take a second for a few thousand entries.
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{joined_paths[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]


def create_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def replace_files(spark: SparkSession, moves: Mapping[str, str]) -> None:
    """Overwrite each target file by renaming its source file. Readers never see a partially written file."""
    rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename_option, 1)
    overwrite[0] = rename_option.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for target, source in moves.items():
        fs, path = resolve_hadoop_path(spark, target)
        file_context_cls.getFileContext(fs.getUri(), hadoop_conf).rename(
            resolve_hadoop_path(spark, source)[1], path, overwrite
        )


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()
