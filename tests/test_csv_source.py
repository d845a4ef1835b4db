"""Reading delivered CSV files with differing headers into the landing form."""

import os
import tempfile

from adpulse import schemas
from adpulse.operators import ledger
from adpulse.sources.csv_files import deliveries, file_pieces, list_files, read_csv_landing, read_headers


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_headers_bind_by_name_and_missing_columns_are_flagged(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up delivery files: one in order, one reordered with padded, recased names
    # and an extra column, one payment file lacking fail_reason.
    _write(folder, "ad_events_20260216_00000.csv",
           "event_date,event_ts,event_type,campaign_id,ad_id,user_id,device_os,country,cost,revenue\n"
           "2026-02-16,2026-02-16 10:00:00,click,C001,A00001,7,iOS,KR,0.5,0\n"
           "2026-02-16,,impression, C002 ,A00002,8,Web,JP,,\n")
    _write(folder, "ad_events_20260216_00001.csv",
           " Revenue ,COST,country,device_os,user_id,ad_id,campaign_id,event_type,event_ts,event_date,placement\n"
           "12.5,0,US,Android,9,A00003,C003,conversion,2026-02-16T11:00:00,2026-02-16,top\n")
    _write(folder, "payment_events_20260216_00000.csv",
           "event_date,event_ts,order_id,user_id,campaign_id,amount,currency,status\n"
           "2026-02-16,2026-02-16 12:00:00,O1,7,C001,30,KRW,success\n")
    landing = read_csv_landing(spark, folder)
    batches = {r.file_name: r for r in landing.batches.collect()}
    assert {(b.feed, b.file_day, b.shard) for b in batches.values()} == {
        ("ad_events", "2026-02-16", 0), ("ad_events", "2026-02-16", 1), ("payment_events", "2026-02-16", 0)
    }
    rows = [tuple(r)[1:] for r in landing.ad_rows.collect()]
    assert ("2026-02-16", "2026-02-16T11:00:00", "conversion", "C003", "A00003", "9", "Android", "US", "0", "12.5") in rows
    assert ("2026-02-16", None, "impression", " C002 ", "A00002", "8", "Web", "JP", None, None) in rows
    assert len(rows) == 3
    checked = {r.batch_id: r for r in ledger.header_check(landing.batches).collect()}
    pay = batches["payment_events_20260216_00000.csv"]
    assert checked[pay.batch_id].missing_columns == ["fail_reason"]
    assert checked[batches["ad_events_20260216_00001.csv"].batch_id].extra_columns == ["placement"]
    pays = landing.payment_rows.collect()
    assert len(pays) == 1 and pays[0].fail_reason is None and pays[0].amount == "30"


def test_large_files_are_read_in_pieces(spark):
    """Every way to cut a made-up file with line breaks, quotes and commas inside quotes
    gives the rows of the whole file."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = ["A1", "a\nb", 'say ""x""', "1,2", "", "é\r\n\n", '""', "last"]
    header = ",".join(schemas.AD_COLUMNS)
    lines = [f'2026-02-16,,click,"{i}",A{n},7,iOS,KR,0.5,0' for n, i in enumerate(ids * 3)]
    _write(folder, "ad_events_20260216_00000.csv", "\n".join([header, *lines]))
    size = os.path.getsize(os.path.join(folder, "ad_events_20260216_00000.csv"))
    want = sorted((f"A{n}", i.replace('""', '"') or None) for n, i in enumerate(ids * 3))
    for piece in (size + 1, size, size // 2, 97, 31, 30, 29):
        landing = read_csv_landing(spark, folder, piece)
        assert sorted((r.ad_id, r.campaign_id) for r in landing.ad_rows.collect()) == want
    assert landing.payment_rows.count() == 0
    pieces = file_pieces(deliveries(read_headers(list_files(spark, folder))), size // 4)
    assert pieces.count() >= 4


def test_only_the_start_of_a_file_is_read_for_its_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "ad_events_20260216.csv"), "wb") as f:
        f.write("﻿event_date,cost\r\n".encode())
        f.truncate(1 << 40)
    assert read_headers(list_files(spark, folder)).first()["header"] == "event_date,cost"
