"""Streams over files arriving in a folder give the batch answers, across a stop and restart."""

import datetime as dt
import os

import pytest
from tests.conftest import rows
from tests.helpers import record, records_df

LATE = dt.datetime(2024, 12, 1)

BATCHES = [
    [record("01/01/2023", "001", "Bus 1", "NAVIGO", "10"), record("01/01/2023", "002", "Tram", "NAVIGO", "5"),
     record(None, "001", "Bus 1", "NAVIGO", "2")],
    [record("02/01/2023", "001", "Bus 1", "NAVIGO", "7"), record("01/01/2023", "001", "Bus 1", "NAVIGO", "10")],
    [record("01/01/2023", "001", "Bus 1", "NAVIGO", "11", published=LATE),
     record("10/03/2023", "002", "Tram", "Moins de 5", "Moins de 5", published=LATE)],
]


def _land(spark, folder, i):
    records_df(spark, BATCHES[i]).coalesce(1).write.parquet(f"{folder}/batch={i}")


@pytest.fixture()
def landing(spark, scratch):
    folder = f"{scratch}/landing"
    _land(spark, folder, 0)
    return folder


def _all(spark):
    return records_df(spark, [r for b in BATCHES for r in b])


def test_landed_archive_stream_takes_each_file_once(spark, scratch):
    import io
    import os
    import zipfile

    from raintap.plans.landed import landed_records
    from raintap.sources.archives import binary_listing
    from raintap.streaming.landed import landed_file_stream, relative_paths, stream_landed_ingest

    header = "JOUR\tCODE_STIF_TRNS\tCODE_STIF_RES\tCODE_STIF_LIGNE\tLIBELLE_LIGNE\tCATEGORIE_TITRE\tNB_VALD\n"

    def land(name, year, rows):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(f"data-rs-{year}/{year}_T1_NB_SURFACE.txt", header + "".join(rows))
        folder = f"{scratch}/landing/batch"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(buf.getvalue())

    land("a2019", 2019, ["04/03/2019\t100\t1000\t000001\tBus 1\tNAVIGO\t12\n"])
    land("a2020", 2020, ["04/03/2020\t100\t1000\t000001\tBus 1\tNAVIGO\t7\n", "bad line\n"])
    out, ckpt = f"{scratch}/landed", f"{scratch}/landed-ckpt"
    root = f"{scratch}/landing"
    stream_landed_ingest(landed_file_stream(spark, root, files_per_batch=1), out, ckpt, root=root)
    land("a2021", 2021, ["04/03/2021\t100\t1000\t000001\tBus 1\tNAVIGO\t5\n"])
    got = stream_landed_ingest(landed_file_stream(spark, root, files_per_batch=1), out, ckpt, root=root)
    want = landed_records(binary_listing(spark, root)).records
    assert rows(got) == rows(relative_paths(want, root))
    assert [r[0] for r in rows(got)] == ["batch/a2019", "batch/a2020", "batch/a2021"]
    assert spark.read.parquet(f"{out}-quarantine").count() == 1


def test_landed_archive_stream_without_files_is_empty(spark, scratch):
    import os

    from raintap.streaming.landed import landed_file_stream, stream_landed_ingest

    os.makedirs(f"{scratch}/landing")
    got = stream_landed_ingest(landed_file_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt")
    assert got.columns[:3] == ["path", "member", "line_no"] and got.count() == 0
