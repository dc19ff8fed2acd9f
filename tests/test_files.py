"""File sources and sinks: sheet folders, cohort files and period datasets round-trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from lossaudit.plans import cohort
from lossaudit.sources.review_files import read_cohort, read_review_files, write_cohort
from lossaudit.sources.tables import SCHEMAS

HEADER = "ticket_id,state_date,resolve_date,ticket_link,ticket_link_formula,log,com,comm,dop_check,min_weekly_change_counter"


def write_sheet(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")


def test_sheet_folder_reads_rows_and_skips_lock_files(spark):
    # Sheets made up for the test; the lock file must never be read.
    root = os.path.join(tempfile.mkdtemp(prefix="sheets-"), "exports")
    main = os.path.join(root, "2025_q4", "main")
    write_sheet(main, "review_2025_w42.csv", ["5,2025-10-13,,https://crm.example.test/tickets/5,,ok,,,,1",
                                              "6,14.10.2025,,,\"=HYPERLINK(\"\"https://crm.example.test/tickets/6\"\", \"\"open\"\")\",,,,true,1"])
    write_sheet(main, "~$review_2025_w42.csv", ["99,2025-10-13,,https://crm.example.test/tickets/99,,x,,,,1"])
    raw = read_review_files(spark, root)
    rows = raw.orderBy("row_no").collect()
    assert [r.ticket_id for r in rows] == ["5", "6"] and [r.row_no for r in rows] == [1, 2]
    assert rows[0].source_file == "exports/2025_q4/main/review_2025_w42.csv"
    loaded = cohort.load_review_exports(raw).orderBy("row_no").collect()
    assert loaded[1].ticket_link == "https://crm.example.test/tickets/6" and loaded[0].category == "main"


def test_cohort_file_round_trip(spark):
    c = spark.createDataFrame([(5, dt.date(2025, 10, 13), "ok; fine", None, "global"),
                               (6, dt.date(2025, 10, 14), None, "тест", "ru")],
                              "ticket_id bigint, state_date date, log string, com string, db_type string")
    path = os.path.join(tempfile.mkdtemp(prefix="cohort-"), "cohort")
    write_cohort(c, path)
    back = read_cohort(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, c.collect()))
    assert read_cohort(spark, path, "ru").count() == 1
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.startswith("ticket_id;state_date;log;com;db_type") and "2025-10-13" in text


def test_known_columns_of_a_wide_sheet_are_read(spark, tmp_path):
    names = [f.name for f in SCHEMAS["review_exports"].fields if f.name not in ("source_file", "row_no")]
    (tmp_path / "wide.csv").write_text(",".join([*(f"x{i}" for i in range(70)), '"two\nlines"', *names]) + "\n" + ",".join("-" * 71) + "," + ",".join(names) + "\n")
    (tmp_path / "narrow.csv").write_text(f"{names[0]}\n1\n")
    narrow, wide = read_review_files(spark, str(tmp_path)).orderBy("source_file").collect()
    assert [wide[n] for n in names] == names and narrow[names[0]] == "1"


def test_a_sheet_without_ticket_ids_stops_no_other(spark, tmp_path, caplog):
    (tmp_path / "good.csv").write_text(" Log ,TICKET_ID\nfine,7\n,8\n")
    (tmp_path / "bad.csv").write_text("log,com\nfine,no\n")
    assert [(r.ticket_id, r.log, r.row_no) for r in read_review_files(spark, str(tmp_path)).orderBy("row_no").collect()] == [("7", "fine", 1), ("8", None, 2)]
    assert "1 sheets have no ticket_id column" in caplog.text
