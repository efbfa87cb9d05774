"""Looking at files through Spark's own file systems."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder; trouble with the storage raises."""
    file_system, hadoop_path = _file_system(spark, path)
    return file_system.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern such as ``folder/day=*/_SUCCESS``."""
    file_system, hadoop_path = _file_system(spark, pattern)
    return [str(status.getPath()) for status in file_system.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _file_system(spark, path)
    file_system.create(hadoop_path, True).close()


def content_tag(spark: SparkSession, path: str) -> str:
    """A short tag that changes with the names, sizes or times of a table's files."""
    file_system, hadoop_path = _file_system(spark, path)
    files = [f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in file_system.listStatus(hadoop_path)]
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:16]


def point_to(spark: SparkSession, pointer: str, target: str) -> None:
    """Makes the file ``pointer`` name ``target``; readers see the old or the new name, never neither."""
    file_system, final = _file_system(spark, pointer)
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    draft = fs.Path(f"{pointer}-{uuid.uuid4().hex}")
    out = file_system.create(draft, True)
    out.write(bytearray(target, "utf-8"))
    out.close()
    rename = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = fs.FileContext.getFileContext(final.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(file_system.makeQualified(draft), file_system.makeQualified(final), options)
