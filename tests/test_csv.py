"""CSV sources: types, broken records, and the same bars as from landed tables."""

from __future__ import annotations

import datetime as dt
import gzip

from helpers import same_rows

from bourse import schemas
from bourse.plans import intake, updates
from bourse.sources.csv_files import read_csv
from bourse.sources.lake import read_layer

SECURITIES = """act_symbol,security_name,listing_exchange,is_etf,last_seen
A,"Ay, ""the"" first
Inc",X,true,2024-01-02
B,"",,false,
C,,X,maybe,2024-01-02
D,Dee,X
E,Ee,X,true,2024-01-02,more
"""
DAY = "ticker,volume,open,close,high,low,window_start,transactions,landed_at\n"


def day_file(path, *rows, broken=""):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress((DAY + "\n".join(rows) + "\n" + broken).encode()))


def test_records_keep_their_texts_and_broken_ones_are_set_apart(spark, tmp_path):
    (tmp_path / "securities.csv").write_text(SECURITIES)
    rows = {r.act_symbol: r for r in read_csv(spark, str(tmp_path), schemas.SECURITIES).collect()}
    assert tuple(rows["A"]) == ("A", 'Ay, "the" first\nInc', "X", True, dt.date(2024, 1, 2), "securities.csv", None)
    assert tuple(rows["B"]) == ("B", "", None, False, None, "securities.csv", None)
    assert {symbol: r.broken for symbol, r in rows.items() if r.broken} == {
        "C": "C,,X,maybe,2024-01-02", "D": "D,Dee,X", "E": "E,Ee,X,true,2024-01-02,more"}


def test_day_files_give_bars_and_a_report(spark, tmp_path):
    folder, lake, day = tmp_path / "flat", str(tmp_path / "lake"), 86_400_000_000_000
    day_file(folder / "2024" / "1970-01-02.csv.gz", f"a,10.9,1,2,3,1,{day},5,2024-01-03T05:00:00.000001",
             f"B,NaN,1,NaN,3,1,{day},5,2024-01-03T05:00:00", broken="x\n")
    day_file(folder / "2024" / "1970-01-02-corrected.csv.gz", f"A,11,1,2.5,3,1,{day},5,2024-01-04T05:00:00")
    (folder / "empty.csv.gz").write_bytes(gzip.compress(DAY.encode()))
    report = {tuple(r) for r in intake.load_csv(spark, str(folder), "day_aggs", lake, "b").collect()}
    assert report == {("day_aggs", "2024/1970-01-02.csv.gz", 3, 2, 1, 10.9), ("day_aggs", "empty.csv.gz", 0, 0, 0, None),
                      ("day_aggs", "2024/1970-01-02-corrected.csv.gz", 1, 1, 0, 11.0)}
    bars = updates.as_bars(updates.storable_bars(updates.vendor_bars(read_layer(spark, lake, "landed", "day_aggs"))))
    on = dt.date(1970, 1, 2)
    assert same_rows(bars.collect(), [("A", on, 1.0, 3.0, 1.0, 2.5, 11, 2.5), ("B", on, 1.0, 3.0, 1.0, None, None, None)])
    broken = read_layer(spark, lake, "landed", "day_aggs_broken").collect()
    assert [tuple(r) for r in broken] == [("2024/1970-01-02.csv.gz", "x")]
