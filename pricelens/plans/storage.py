"""File-level helpers for stored layers: partitioned writes, reads and partition drops.

Deletion is limited to folders a job created itself in the same run.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def delete_own_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete a folder this job wrote in the same run."""
    fs, jpath = _fs(spark, path)
    return bool(fs.delete(jpath, True))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def file_address(uri: str) -> str:
    """One spelling of a file's address, as 'file:/a' and 'file:///a' are the same."""
    return re.sub(r"^(\w+):/+", r"\1:/", uri)


def matching_files(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Files that match ``pattern`` or lie in a folder that does: path by ``file_address``; reads no rows."""
    fs, jpath = _fs(spark, pattern)
    found, todo = {}, list(fs.globStatus(jpath) or [])
    while todo:
        status = todo.pop()
        path = status.getPath()
        if path.getName().startswith(("_", ".")):
            continue
        if status.isDirectory():
            todo.extend(fs.listStatus(path))
        else:
            found[file_address(path.toUri().toString())] = path.toString()
    return dict(sorted(found.items()))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column that have a folder under ``path``; reads no rows."""
    if not path_exists(spark, path):
        return []
    fs, jpath = _fs(spark, path)
    folders = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return sorted(name.removeprefix(f"{column}=") for name in folders if name.startswith(f"{column}="))


def move_day_files(spark: SparkSession, staged: str, folder: str, prefix: str) -> None:
    """Move the files of ``staged``/dt=<day> (written by the same job) to ``folder``/<prefix><day>.csv.

    Further files of a day get a number.  A file that is already there is never replaced.
    """
    fs, target = _fs(spark, folder)
    fs.mkdirs(target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    seen: dict[str, int] = {}
    for part in sorted(p for p in matching_files(spark, f"{staged}/dt=*").values()):
        day = part.rsplit("/", 2)[1].removeprefix("dt=")
        seen[day] = seen.get(day, 0) + 1
        name = f"{prefix}{day}.csv" if seen[day] == 1 else f"{prefix}{day}-{seen[day]}.csv"
        if fs.exists(path(f"{folder}/{name}")) or not fs.rename(path(part), path(f"{folder}/{name}")):
            raise FileExistsError(f"{folder}/{name}")


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], replace: str = "static",
                      sort_cols: list[str] | None = None, fmt: str = "parquet", gather: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    ``replace='static'`` replaces the whole table (a full rebuild);
    ``replace='dynamic'`` replaces only the partitions present in ``df``.
    Rows are gathered by the partition columns first, so each partition gets few
    files.  One task writes a partition up to 200 shuffle partitions; where
    more are set for larger data, as many more tasks share it.  The number of
    tasks is fixed, as opening a file for every partition takes longer than
    writing few rows, and merged tasks would do that one after the other.
    ``gather=False`` leaves rows where they are, if they lie together already.
    """
    out = df
    if gather:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tasks = max(1, parts // 200)
        rest = [c for c in df.columns if c not in partition_cols]
        share = [F.pmod(F.xxhash64(*rest), F.lit(tasks))] if tasks > 1 and rest else []
        out = df.repartition(parts, *partition_cols, *share)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", replace)
        .partitionBy(*partition_cols)
        .format(fmt)
        .options(**({"compression": "zstd"} if fmt == "parquet" else {}))
        .save(path)
    )


def read_layer(spark: SparkSession, path: str, columns: list[str], schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a stored layer back with its columns in the given order."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).select(*columns)
