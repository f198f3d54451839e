"""Reading landed CSV and JSON files gives the same rows as the line and
request tables they were written from."""

import os
import tempfile

from pyspark.sql import functions as F

from cardpulse.sources.requests import decode_requests, read_request_files
from cardpulse.sources.tables import read_table
from cardpulse.sources.uploads import parse_upload_lines, read_upload_files
from tests.frames import assert_same, spark_rows


def _work(spark):
    return tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", ""))


def test_upload_files_round_trip(spark, odd):
    lines = read_table(spark, odd, "upload_lines").orderBy("upload_name", "line_no").collect()
    landing = os.path.join(_work(spark), "landing")
    files = {}
    for r in lines:
        files.setdefault(r.upload_name, []).append(r.line)
    names = {}
    for i, (name, text) in enumerate(sorted(files.items())):
        path = os.path.join(landing, f"{i:05d}.csv")
        os.makedirs(landing, exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(text) + "\n")
        names[os.path.basename(path)] = name
    # Small splits so that files are read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_upload_files(spark, landing)
        mapping = spark.createDataFrame(list(names.items()), "file string, upload_name string")
        read = read.withColumn("file", F.element_at(F.split("upload_name", "/"), -1)).drop("upload_name")
        read = read.join(mapping, "file").drop("file")
        got = parse_upload_lines(read)
        want = parse_upload_lines(read_table(spark, odd, "upload_lines"))
        cols = want.columns
        assert_same(spark_rows(got, cols), spark_rows(want, cols))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_request_files(spark, odd):
    reqs = read_table(spark, odd, "api_requests").filter(F.col("body") != "").limit(40).collect()
    landing = os.path.join(_work(spark), "requests")
    os.makedirs(landing)
    for r in reqs:
        with open(os.path.join(landing, f"{r.request_id}.json"), "w", encoding="utf-8") as fh:
            fh.write(r.body)
    got = decode_requests(read_request_files(spark, landing))
    got = got.select(*[c for c in got.columns if c not in ("request_id", "received_at")])
    table = read_table(spark, odd, "api_requests").filter(F.col("request_id").isin([r.request_id for r in reqs]))
    want = decode_requests(table.withColumn("content_type", F.lit("application/json")))
    want = want.select(*[c for c in want.columns if c not in ("request_id", "received_at")])
    assert_same(spark_rows(got), spark_rows(want))


def test_backfill_from_files_equals_backfill_from_lines(spark, sf001):
    from cardpulse.plans import jobs

    lines = read_table(spark, sf001, "upload_lines").orderBy("upload_name", "line_no").collect()
    landing = os.path.join(_work(spark), "landing")
    files = {}
    for r in lines:
        files.setdefault(r.upload_name, []).append(r.line)
    for name, text in files.items():
        path = os.path.join(landing, name.replace("/", "_"))
        os.makedirs(landing, exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(text) + "\n")
    got = jobs.backfill_profiles_from_files(spark, landing)
    want = jobs.backfill_profiles_from_uploads(spark, sf001)
    assert_same(spark_rows(got), spark_rows(want))
