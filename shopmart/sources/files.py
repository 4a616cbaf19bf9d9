"""Reading and writing warehouse tables: Parquet, ORC and tab-delimited text, catalog tables over a
location, and the partition write modes the loads rely on.

Tables are folders partitioned by ``ds`` (``<table>/ds=<value>/part-*.parquet``). One named
partition is replaced by overwriting its folder, which also works for an empty result; a dynamic
overwrite replaces only the partitions present in the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker for NULL in tab-delimited text.
TSV_NULL = "\\N"


def _ds_text(ds) -> str:
    return ds.isoformat() if isinstance(ds, dt.date) else str(ds)


def partition_path(table_path: str, ds, column: str = "ds") -> str:
    return f"{table_path.rstrip('/')}/{column}={_ds_text(ds)}"


# Formats -------------------------------------------------------------------------------------


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with many_open_partitions(df.sparkSession):
        writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a Parquet table; with ``schema`` the partition columns keep the declared types (a
    text ``ds`` stays text in either spelling instead of being inferred)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_orc(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with many_open_partitions(df.sparkSession):
        writer.orc(path)


def read_orc(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.orc(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row and line. NULL fields are left out."""
    df.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    return reader.option("mode", "FAILFAST").json(path)


def _escaped(text: Column) -> Column:
    slashes = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(slashes, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _unescaped(text: Column) -> Column:
    # A doubled slash is put aside first, as a character that no text has, lest "\\\\n" turn into a line break.
    aside = F.lit("\uffff")
    plain = F.replace(text, F.lit("\\\\"), aside)
    return F.replace(F.replace(F.replace(plain, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")), aside, F.lit("\\"))


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with each text column changed."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: change(F.col(name)) for name in names})


def write_tsv(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Headerless tab-delimited text; NULL is written as ``\\N`` and an empty string as ``""``, so
    NULL, the empty string and the text 'null' stay distinct. White space is kept. Line breaks within a text are
    written as ``\\n`` and ``\\r``, so that every row is one line and readers can split a file anywhere."""
    writer = (
        _texts(df, _escaped).write.mode(mode)
        .option("sep", "\t")
        .option("header", "false")
        .option("nullValue", TSV_NULL)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with many_open_partitions(df.sparkSession):
        writer.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads text as :func:`write_tsv` writes it, with an explicit schema (no inference)."""
    rows = (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("nullValue", TSV_NULL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _texts(rows, _unescaped)


def bulk_load_tsv(spark: SparkSession, text_path: str, schema: T.StructType, table_path: str) -> DataFrame:
    """Loads a tab-delimited file into a columnar table, replacing all of it; returns the table."""
    write_parquet(read_tsv(spark, text_path, schema), table_path)
    return spark.read.parquet(table_path)


# Catalog tables ------------------------------------------------------------------------------


def declare_external_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    fmt: str = "parquet",
    partition_cols: tuple[str, ...] = ("ds",),
) -> DataFrame:
    """Declares (or redeclares) a typed table over existing files and scans it by name.

    The table is external: dropping or redeclaring it leaves the files alone. Partitions are
    discovered from the folder layout.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt}{parts} LOCATION '{location}'")
    if partition_cols:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


# Partition writes ----------------------------------------------------------------------------

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
PAGE_BYTES_CONF = "parquet.page.size"


@contextmanager
def many_open_partitions(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Within it, a task that writes by partition keeps up to ``most`` of its files open at once.

    Otherwise Spark sorts each task's rows by partition first, and those of one large file may take gigabytes. Each
    open Parquet file sets aside room for one page, so pages are kept to 128 KB instead of 1 MB: eight tasks would
    otherwise fill a heap of 1 GB. A setting of the session's own is left as it is.
    """
    if spark.conf.get(OPEN_FILES_CONF, "0") != "0":
        yield
        return
    settings = {OPEN_FILES_CONF: str(most)}
    if spark.conf.get(PAGE_BYTES_CONF, None) is None:
        settings[PAGE_BYTES_CONF] = str(128 * 1024)
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)



def overwrite_partition(
    df: DataFrame, table_path: str, ds, column: str = "ds", fmt: str = "parquet", **options: str
) -> None:
    """Replaces one partition with ``df`` (its partition column is dropped), even when empty. ``options`` are the
    writer's."""
    data = df.drop(column) if column in df.columns else df
    data.write.mode("overwrite").format(fmt).options(**options).save(partition_path(table_path, ds, column))


def overwrite_dynamic(df: DataFrame, table_path: str, column: str = "ds", fmt: str = "parquet") -> None:
    """Routes rows to partitions by their ``column`` and replaces only the partitions written; a
    partition that receives no row keeps its old rows."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
    with many_open_partitions(df.sparkSession):
        writer.format(fmt).save(table_path)


def append_partition(df: DataFrame, table_path: str, ds, column: str = "ds", fmt: str = "parquet") -> None:
    """Stamps ``df`` with load date ``ds`` and appends it (columns bind by name)."""
    stamped = df.withColumn(column, F.lit(ds).cast("date") if isinstance(ds, dt.date) else F.lit(ds))
    stamped.write.mode("append").partitionBy(column).format(fmt).save(table_path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms. A path without a scheme is on
    the cluster's default file system, as it is for Spark's readers and writers."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, place = file_system(spark, path)
    return fs.exists(place)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` in the ``column=value`` sub-folders of ``path``, sorted; none if it doesn't exist."""
    prefix = f"{column}="
    fs, place = file_system(spark, path)
    if not fs.exists(place):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(place) if status.isDirectory()]
    return sorted(name[len(prefix):] for name in names if name.startswith(prefix))
