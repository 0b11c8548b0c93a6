"""File operations missing from the DataFrame API, implemented with the session's Hadoop file systems."""

import posixpath
import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_COMPLETE = "_COMPLETE"


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def escape_glob_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so that readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def input_size(df: DataFrame) -> int | None:
    """Return the input size of ``df`` in bytes from Spark's existing file listings, or None if it reads no files."""
    if not len(df._jdf.inputFiles()):
        return None
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all data files in a folder, without reading their contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return listing.groupBy().sum("length").first()[0] or 0


def write_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write or overwrite a small file, creating parent folders as needed. Strings are encoded as UTF-8."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``. A custom marker is used because Spark's ``_SUCCESS`` can be disabled."""
    write_file(spark, join(folder, _COMPLETE), "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, join(folder, _COMPLETE))
