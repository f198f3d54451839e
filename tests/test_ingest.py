"""Continuous ingest publishes every line and request once, in any landing order."""

import json
import os

import pyarrow.parquet as pq

from cardpulse.plans import jobs
from cardpulse.schemas import SNAKE_TO_CAMEL, TX_FIELDS
from cardpulse.session import run_folder
from tests.frames import assert_same, spark_rows


def test_landed_in_parts_equals_batch_ingest(spark, odd):
    work = run_folder(spark, "ingest-test")
    for table in ("upload_lines", "api_requests"):
        os.makedirs(f"{work}/landing/{table}.parquet")
    runs = []
    for part in (2, 0, 1, 0):
        for table in ("upload_lines", "api_requests"):
            rows = pq.read_table(f"{odd}/{table}.parquet")
            # The fourth part holds rows of an earlier one again.
            chosen = rows.take(list(range(part, rows.num_rows, 3)))
            pq.write_table(chosen, f"{work}/landing/{table}.parquet/part-{len(runs)}.parquet")
        runs.append(jobs.incremental_ingest(spark, f"{work}/landing", f"{work}/progress").count())
    assert runs[0] < runs[1] < runs[2] == runs[3]
    again = jobs.incremental_ingest(spark, f"{work}/landing", f"{work}/progress")
    assert again.count() == runs[3]

    got = {"upload": [], "request": []}
    for r in again.collect():
        got[r.source].append((r.origin, r.position, r.key, *[r[f] for f in TX_FIELDS]))
    for source, batch, names in (
        ("upload", jobs.csv_upload_ingest(spark, odd), SNAKE_TO_CAMEL),
        ("request", jobs.http_request_ingest(spark, odd), {f: f for f in TX_FIELDS}),
    ):
        want = []
        for origin, position, key, value in map(tuple, batch.collect()):
            fields = json.loads(value)
            want.append((str(origin), position, key, *[fields[names[f]] for f in TX_FIELDS]))
        assert_same(sorted(got[source], key=str), sorted(want, key=str))
    for table in ("upload_lines", "api_requests"):
        messages = spark.read.json(f"{work}/progress/{table}/messages")
        assert messages.count() == len(got["upload" if table == "upload_lines" else "request"])
        assert not spark.read.parquet(f"{work}/progress/{table}/quarantine").isEmpty()
