"""Writing tables so that a rerun or a resume after a stop gives the same result.

A table is written whole into a folder that does not exist yet; Spark
commits the folder only when all tasks finish and marks it with
``_SUCCESS``.  A resumed run reuses committed tables.  A write that stopped
halfway leaves an unmarked folder; the next attempt goes to ``<path>-2``, then
``<path>-3``, and ``table_at`` finds the one that was committed.  Nothing here
ever deletes or overwrites an existing folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(conf).exists(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def table_at(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Where the table ``path`` is committed and True, or where its next attempt goes and False."""
    attempt = 1
    while True:
        folder = path if attempt == 1 else f"{path}-{attempt}"
        if committed(spark, folder):
            return folder, True
        if not path_exists(spark, folder):
            return folder, False
        attempt += 1


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of all files under ``path`` on its own file system;
    empty if there is no such path."""
    if not path_exists(spark, path):
        return ""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files, found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}")
    return ",".join(sorted(found))


def write_table(df: DataFrame, path: str, resume: bool = True, partition_by=None) -> DataFrame:
    """Writes ``df`` as Parquet to the new folder ``path`` and returns the table.

    With ``resume`` a committed table is reused, and a write that stopped
    halfway is made anew beside it (see ``table_at``).  Without it an existing
    folder is an error.
    """
    spark = df.sparkSession
    if resume:
        path, done = table_at(spark, path)
        if done:
            return spark.read.parquet(path)
    elif path_exists(spark, path):
        raise FileExistsError(f"{path} exists; write to a new folder or resume")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def write_table_once(spark: SparkSession, path: str, build) -> DataFrame:
    """The table at ``path``: read if it was committed, else written from ``build()``."""
    folder, done = table_at(spark, path)
    return spark.read.parquet(folder) if done else write_table(build(), path)


# Text is written and read exactly: no trimming of blanks, nulls kept apart from empty text,
# quotes doubled, backslashes plain, line breaks inside quotes.
_CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                "nullValue": "", "emptyValue": '""', "escape": '"', "lineSep": "\n"}
# While reading, an absent value stands as these two control characters, since "" is empty text.
_CSV_ABSENT = {"nullValue": "\x01\x02", "emptyValue": ""}
#: Values may hold line breaks, so one task reads a file from start to end; this bounds its work.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line, for hand-off to other tools, into a new folder."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """CSV with a header line, read with a declared schema."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS | _CSV_ABSENT, multiLine=True).csv(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, partition_column=None,
              lower=None, upper=None, partitions: int = 1) -> DataFrame:
    """A database table over JDBC, read in parallel ranges of ``partition_column``."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict) -> DataFrame:
    """The result of a query run inside the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


def join_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)
