"""CSV, zip and versioned-table round trips and failure rules, each in a fresh
temporary folder."""

import json
import os
import tempfile
import zipfile
from datetime import datetime as dt

import pytest

from caisse import schemas
from caisse.sources import csv as csv_source
from caisse.sources import zipped
from caisse.sources.sinks import VersionedTable

HEADER = "id_pay,id_order,dim_status,dim_type,m_amount,m_cashback,m_credit,date_created\n"
# Invented payment rows: text with commas, doubled quotes, edge spaces, an
# emoji and an HTML entity; NULLs as empty fields; an offset timestamp.
GOOD = [
    '1,10,ACCEPTED,CARD,12.5,0.0,,2024-01-01 10:00:00.123456 UTC\n',
    '2,10,"accepted"," Card , visa ",3.0,0.0,0.0,2024-01-01 10:05:00 UTC\n',
    '3,,REFUSED,"say ""hi"" ☕ &amp;",,,,2024-01-01 11:00:00+01:00\n',
    '3,,REFUSED,"say ""hi"" ☕ &amp;",,,,2024-01-01 11:00:00+01:00\n',
]


def _write(lines, name="part-0.csv", header=HEADER):
    d = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(d, name), "w", encoding="utf-8") as f:
        f.write(header + "".join(lines))
    return d


def test_typed_scan_round_trip(spark):
    rows = sorted(csv_source.typed_scan(spark, _write(GOOD), schemas.PAYMENT_FIELDS).collect(),
                  key=lambda r: r.id_pay)
    assert len(rows) == 4
    assert rows[0].m_credit is None and rows[0].date_created == dt(2024, 1, 1, 10, 0, 0, 123456)
    assert rows[1].dim_type == " Card , visa "
    assert rows[2].dim_type == 'say "hi" ☕ &amp;' and rows[2].id_order is None
    assert rows[2].date_created == dt(2024, 1, 1, 10)
    assert rows[2] == rows[3]


# Made-up broken lines: an empty required id, text in a number column, a
# missing field, an unparsable timestamp.
@pytest.mark.parametrize("bad", [
    ',10,ACCEPTED,CARD,1.0,0.0,0.0,2024-01-01 10:00:00 UTC\n',
    '9,ten,ACCEPTED,CARD,1.0,0.0,0.0,2024-01-01 10:00:00 UTC\n',
    '9,10,ACCEPTED,CARD,1.0,0.0,2024-01-01 10:00:00 UTC\n',
    '9,10,ACCEPTED,CARD,1.0,0.0,0.0,not a time\n',
])
def test_typed_scan_fails_on_invalid_line(spark, bad):
    df = csv_source.typed_scan(spark, _write(GOOD + [bad]), schemas.PAYMENT_FIELDS)
    with pytest.raises(Exception, match="invalid CSV line"):
        df.collect()
    with pytest.raises(Exception, match="invalid CSV line"):
        df.count()


def test_quarantine_scan_numbers_lines(spark):
    # Made-up broken lines: text in the id column, then a short line.
    bad = ['x1,10,ACCEPTED,CARD,1.0,0.0,0.0,2024-01-01 10:00:00 UTC\n',
           '9,10,ACCEPTED,CARD,1.0,0.0\n']
    d = _write(GOOD[:2] + bad[:1] + GOOD[2:] + bad[1:])
    valid, quarantined = csv_source.quarantine_scan(spark, d, schemas.PAYMENT_FIELDS)
    assert valid.count() == 4
    q = sorted((r.line_no, r.text) for r in quarantined.collect())
    assert [n for n, _ in q] == [4, 7]
    assert q[0][1] == bad[0].rstrip("\n")


def test_quoted_empty_text_and_odd_separators_are_kept(spark):
    # Made up: a quoted empty text, and a name with a line separator inside.
    odd = ['5,10,"","a\u2028b\x0c",1.0,,,2024-01-01 10:00:00 UTC\n',
           '6,10,,"",1.0,,,2024-01-01 10:00:00 UTC\n']
    d = _write(odd)
    with zipfile.ZipFile(os.path.join(d, "a.zip"), "w") as zf:
        zf.writestr("payments.csv", HEADER + "".join(odd))
    scans = [csv_source.typed_scan(spark, d + "/*.csv", schemas.PAYMENT_FIELDS),
             csv_source.quarantine_scan(spark, d + "/*.csv", schemas.PAYMENT_FIELDS)[0],
             zipped.zip_csv_scan(spark, d + "/*.zip", "payments.csv", schemas.PAYMENT_FIELDS)]
    for scan in scans:
        got = sorted((r.id_pay, r.dim_status, r.dim_type) for r in scan.collect())
        assert got == [(5, "", "a\u2028b\x0c"), (6, None, "")]


def test_quarantine_load_counts_all_lines(spark):
    out = tempfile.mkdtemp(prefix="run-")
    # A made-up broken line follows good ones.
    valid = csv_source.quarantine_load(spark, _write(GOOD + ["9,10,ACCEPTED\n"]),
                                       schemas.PAYMENT_FIELDS, out)
    counts = {r.kind: r.lines for r in spark.read.parquet(f"{out}/line_counts").collect()}
    assert valid.count() == 4 and counts == {"valid": 4, "quarantined": 1}


def test_only_extracts_that_pass_their_schema_file_are_loaded(spark):
    out = tempfile.mkdtemp(prefix="run-")
    declared = [{"name": n, "field_type": t, "mode": m} for n, t, m in schemas.PAYMENT_FIELDS]
    for name, fields in (("loose", declared), ("strict", [f | {"mode": "REQUIRED"} for f in declared])):
        with open(f"{out}/{name}.json", "w") as f:
            json.dump(fields, f, indent=1)
    src = _write(GOOD)
    # A made-up extract with text in a number column.
    bad = _write(GOOD + ["9,n/a,ACCEPTED,CARD,1.0,0.0,0.0,2024-01-01 10:00:00 UTC\n"])
    report = csv_source.load_checked_extracts(
        spark, [(src, f"{out}/strict.json", "strict"), (bad, f"{out}/loose.json", "bad"),
                (src, f"{out}/loose.json", "good")], f"{out}/raw").collect()
    assert {r.table_name: r.loaded for r in report} == {"strict": False, "bad": False, "good": True}
    assert os.listdir(f"{out}/raw") == ["good"]
    order = {r.table_name: r for r in report if r.column_name == "id_order"}
    assert (order["bad"].position, order["bad"].empty_values, order["bad"].bad_values) == (2, 2, 1)
    assert order["strict"].required and not order["good"].required


def test_zip_members(spark):
    d = tempfile.mkdtemp(prefix="run-")
    with zipfile.ZipFile(os.path.join(d, "a.zip"), "w") as zf:
        zf.writestr("payments.csv", HEADER + "".join(GOOD[:2]))
        zf.writestr("other.txt", "not data")
    with zipfile.ZipFile(os.path.join(d, "b.zip"), "w") as zf:
        zf.writestr("payments.csv", HEADER + "".join(GOOD[2:]))
    with zipfile.ZipFile(os.path.join(d, "c.zip"), "w") as zf:
        zf.writestr("other.txt", "no member here")
    rows = zipped.zip_csv_scan(spark, f"{d}/*.zip", "payments.csv",
                               schemas.PAYMENT_FIELDS).collect()
    assert sorted(r.id_pay for r in rows) == [1, 2, 3, 3]
    with open(os.path.join(d, "d.zip"), "wb") as f:
        f.write(b"this is not a zip archive")
    with pytest.raises(Exception):
        zipped.zip_csv_scan(spark, f"{d}/*.zip", "payments.csv",
                            schemas.PAYMENT_FIELDS).collect()


def test_each_line_of_an_archive_is_parsed_once(spark):
    lines = spark.createDataFrame([("a", 2, "1,2")], "file string, line_no long, text string")
    rows = csv_source.strict_lines(lines, schemas.PAYMENT_FIELDS)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1


def test_bronze_load_appends_and_reload_replaces(spark):
    src = _write(GOOD)
    raw = tempfile.mkdtemp(prefix="run-")
    extracts = [(src, "payments", schemas.PAYMENT_FIELDS)]
    assert csv_source.bronze_load(spark, extracts, raw).collect()[0].rows == 4
    assert csv_source.bronze_load(spark, extracts, raw).collect()[0].rows == 8
    again = csv_source.bronze_reload(spark, extracts, raw + "/v")
    again = csv_source.bronze_reload(spark, extracts, raw + "/v")
    assert again.collect()[0].rows == 4


def test_failed_reload_keeps_previous_contents(spark):
    raw = tempfile.mkdtemp(prefix="run-")
    good = [(_write(GOOD), "payments", schemas.PAYMENT_FIELDS)]
    csv_source.bronze_reload(spark, good, raw)
    broken = [(_write(GOOD[:1] + ['x,1,A,B,1,1,1,2024-01-01 10:00:00 UTC\n']), "payments",
               schemas.PAYMENT_FIELDS)]
    with pytest.raises(Exception):
        csv_source.bronze_reload(spark, broken, raw)
    assert VersionedTable(spark, f"{raw}/payments").read().count() == 4
