"""Storage round trips are exact, and streams lose and repeat nothing across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shopmart import jobs
from shopmart.sources import files
from shopmart.sources.raw import RawTables
from tests.compare import assert_same_rows, spark_rows

D = dt.date(2024, 2, 25)


def same(a, b):
    assert a.columns == b.columns
    assert [f.dataType for f in a.schema.fields] == [f.dataType for f in b.schema.fields]
    assert_same_rows(spark_rows(a)[1], spark_rows(b)[1])


def test_parquet_orc_tsv_round_trips(spark, sf0001):
    raw = RawTables(spark, sf0001)
    same(jobs.io_parquet_roundtrip(spark, sf0001), raw.read("app_log"))
    same(jobs.io_orc_roundtrip(spark, sf0001), raw.read("order_info"))
    same(jobs.io_tsv_roundtrip(spark, sf0001), raw.read("user_info"))


def test_tsv_keeps_null_empty_and_text_null(spark, tmp_path):
    # Made-up rows for the test.
    texts = [None, "", "null", " 张三 ", "a\tb", "\\N", "\\", "\\n", "\\\\n", "two\r\nlines\n", '"', '"quoted"\n', "\\\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, name string")
    path = str(tmp_path / "t")
    files.write_tsv(df, path)
    back = files.read_tsv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_one_tsv_file_is_read_by_several_tasks(spark, tmp_path):
    df = spark.range(50_000).select("id", F.lit("line\n" * 5).alias("text"))
    files.write_tsv(df.coalesce(1), str(tmp_path / "t"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        back = files.read_tsv(spark, str(tmp_path / "t"), df.schema)
        assert back.select(F.spark_partition_id()).distinct().count() > 3
        assert back.exceptAll(df).isEmpty() and back.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_rows_are_not_sorted_to_write_partitions(spark, tmp_path, monkeypatch):
    # Without a sort, the rows of a partition keep their order, and a task needs no room for all of its rows.
    seen = []
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(spark.conf.get(files.OPEN_FILES_CONF)), parquet(*a, **k)))
    before = spark.conf.get(files.OPEN_FILES_CONF)
    rows = spark.range(1000).withColumn("ds", F.col("id") % 150)  # more partitions than files may be open
    files.write_parquet(rows, str(tmp_path / "t"), ["ds"])
    assert seen == ["100"] and spark.conf.get(files.OPEN_FILES_CONF) == before
    assert_same_rows(spark_rows(spark.read.parquet(str(tmp_path / "t")).select("id", F.col("ds").cast("long")))[1], spark_rows(rows)[1])


def test_open_files_set_aside_small_pages(spark):
    assert spark.conf.get(files.PAGE_BYTES_CONF, None) is None
    with files.many_open_partitions(spark):
        assert int(spark.conf.get(files.PAGE_BYTES_CONF)) * 100 * 8 < 2**27  # eight tasks with 100 files each
    assert spark.conf.get(files.PAGE_BYTES_CONF, None) is None
    spark.conf.set(files.PAGE_BYTES_CONF, "65536")
    try:
        with files.many_open_partitions(spark):
            assert spark.conf.get(files.PAGE_BYTES_CONF) == "65536"
        assert spark.conf.get(files.PAGE_BYTES_CONF) == "65536"
    finally:
        spark.conf.unset(files.PAGE_BYTES_CONF)


def test_external_table_scans_all_rows(spark, sf0001):
    same(jobs.io_external_table(spark, sf0001), RawTables(spark, sf0001).read("order_detail"))


def test_partition_overwrites(spark, sf0001):
    fact = jobs.dwd_trade_order_detail_inc(spark, sf0001)
    emptied = jobs.io_overwrite_partition(spark, sf0001)
    assert_same_rows(spark_rows(emptied)[1], spark_rows(fact.where(F.col("ds") != D).select(*emptied.columns))[1])
    dynamic = jobs.io_overwrite_dynamic(spark, sf0001)
    keep = (F.col("ds") <= D - dt.timedelta(days=2)) | (F.col("sku_id") == 1) | (F.col("ds") > D)
    expected = fact.where(keep)
    # A touched day without SKU-1 rows keeps its old rows.
    touched = {r["ds"] for r in fact.where(F.col("ds").isin(D - dt.timedelta(days=1), D) & (F.col("sku_id") == 1)).collect()}
    for d in (D - dt.timedelta(days=1), D):
        if d not in touched:
            expected = expected.unionByName(fact.where(F.col("ds") == d))
    assert_same_rows(spark_rows(dynamic)[1], spark_rows(expected.select(*dynamic.columns))[1])


def test_append_twice_and_report_history(spark, sf0001):
    summary = jobs.dws_trade_user_order_1d(spark, sf0001)
    appended = jobs.io_append_partition(spark, sf0001)
    assert appended.count() == 2 * summary.count()
    history = jobs.io_report_history(spark, sf0001)
    assert sorted({r["ds"] for r in history.collect()}) == [D - dt.timedelta(days=2), D - dt.timedelta(days=1), D]
    for d in (D - dt.timedelta(days=1), D):
        assert history.where(F.col("ds") == d).count() == jobs.ads_user_stats(spark, sf0001, d).count()


def test_validation_and_ingest_partition_the_lines(spark, sf0001):
    lines = RawTables(spark, sf0001).read("log_lines")
    distinct = lines.dropDuplicates(["topic_partition", "line_offset"]).count()
    bad = jobs.log_line_validation(spark, sf0001).count()
    good = jobs.stream_log_to_table(spark, sf0001).count()
    assert bad + good == distinct and bad > 0


def test_streams_read_a_table_of_several_files(spark, sf0001, tmp_path):
    RawTables(spark, sf0001).read("log_lines").repartition(3).write.parquet(str(tmp_path / "log_lines.parquet"))
    for job in (jobs.stream_log_landing, jobs.stream_log_to_table, jobs.stream_traffic_board):
        same(job(spark, str(tmp_path)), job(spark, sf0001))


def _land_chunks(spark, sf0001, folder, chunks):
    lines = RawTables(spark, sf0001).read("log_lines")
    # Split the lines into files by offset, with the repeated copies kept, as a topic would land them.
    bounds = [0, 40, 90, 10**9]
    for i in chunks:
        part = lines.where((F.col("line_offset") >= bounds[i]) & (F.col("line_offset") < bounds[i + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk={i}")
