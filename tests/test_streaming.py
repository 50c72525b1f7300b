"""Archive ingest as a stream: stops and restarts end in the batch load's tables."""

import glob
import os
import time

import pytest

from canteiro.plans.ingest import current_tables, ingest_archives
from canteiro.plans.store import TableStore
from canteiro.session import fresh_folder
from canteiro.streaming.archives import archive_stream, ingest_archive_stream, run_until_done, start_ingest
from conftest import values
from test_archives import AREA_HEADER, AREA_ROWS, WORK_HEADER, WORK_ROWS, archive_rows, csv_bytes, zip_bytes


def landed_archives():
    works = csv_bytes(WORK_HEADER, WORK_ROWS)
    areas = csv_bytes(AREA_HEADER, AREA_ROWS)
    return [
        ("1.zip", zip_bytes([("obras.csv", works), ("areas.csv", areas)])),
        ("2.zip", b""),
        ("3.zip", zip_bytes([("obras.csv", csv_bytes(WORK_HEADER, WORK_ROWS[:1], sep=","))])),
        ("4.zip", b"<html>"),
        ("5.zip", zip_bytes([("AREAS.CSV", csv_bytes(AREA_HEADER, AREA_ROWS[:1], sep="|"))])),
    ]


def test_stream_with_stops_equals_batch_load(spark):
    archives = archive_rows(spark, landed_archives())
    landing = fresh_folder(spark, "landing")
    # Two files, landing one after the other, so the stream sees two micro-batches.
    for i, part in enumerate([archives.where("caminho < '3'"), archives.where("caminho >= '3'")]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
        time.sleep(1)

    batch_store = TableStore(spark, fresh_folder(spark, "batch"))
    ingest_archives(batch_store, archives)

    store = TableStore(spark, fresh_folder(spark, "stream"))
    checkpoint = fresh_folder(spark, "checkpoint")
    starts, finished = 0, False
    while not finished:
        starts += 1
        stream = archive_stream(spark, landing + "/*", files_per_trigger=1)
        finished = run_until_done(start_ingest(store, stream, checkpoint, stop_after=1 if starts < 4 else None))
    assert starts == 4
    assert values(current_tables(store)) == values(current_tables(batch_store))
    assert {r.table_name: r.caminho for r in current_tables(store).collect()} == {"obras": "3.zip", "areas": "5.zip"}


@pytest.mark.parametrize("files", [1, 3])
def test_archive_table_is_streamed_from_a_file_or_a_folder(spark, scratch, files):
    archives = archive_rows(spark, landed_archives())
    archives.repartition(files).write.parquet(f"{scratch}/arquivos.parquet")
    if files == 1:
        written, = glob.glob(f"{scratch}/arquivos.parquet/*.parquet")
        os.makedirs(f"{scratch}/one")
        os.link(written, f"{scratch}/one/arquivos.parquet")
    found = ingest_archive_stream(spark, f"{scratch}/one" if files == 1 else scratch)
    assert {r.table_name: r.caminho for r in found.collect()} == {"obras": "3.zip", "areas": "5.zip"}


def test_stream_of_landed_zip_files(spark):
    from canteiro.sources.archives import landed_archives
    from canteiro.streaming.archives import landed_archive_stream

    landing = fresh_folder(spark, "landed")
    for i, (name, data) in enumerate(landed_archives_content()):
        path = os.path.join(landing, name)
        with open(path, "wb") as f:
            f.write(data)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    batch_store = TableStore(spark, fresh_folder(spark, "batch"))
    ingest_archives(batch_store, landed_archives(spark, landing + "/*.zip"))
    store = TableStore(spark, fresh_folder(spark, "stream"))
    stream = landed_archive_stream(spark, landing, files_per_trigger=2)
    assert run_until_done(start_ingest(store, stream, fresh_folder(spark, "checkpoint")))
    assert values(current_tables(store)) == values(current_tables(batch_store))
    assert {r.table_name for r in current_tables(store).collect()} == {"obras", "areas"}


def landed_archives_content():
    # Empty files are not listed by the file source, so none is landed here.
    return [(name, data) for name, data in landed_archives() if data]
