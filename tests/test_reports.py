"""Export formats on made-up rows: mailing list quoting, sorting and
addresses; registration lines; CSV extract quoting."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from gridmart.plans import reports, services
from gridmart.sources.tables import SCHEMAS, SERVICE_FIELDS
from tests.conftest import data_root


def _rows(spark, records):
    out = []
    for seq, rec in enumerate(records, start=1):
        base = dict.fromkeys(SERVICE_FIELDS, None)
        base.update(rec)
        out.append((dt.date(2016, 10, 1), seq, *[base[f] for f in SERVICE_FIELDS]))
    return spark.createDataFrame(out, SCHEMAS["service_rows"])


def test_mailing_list_format(spark):
    # Made-up customers: a name with a middle part, one without a comma, an
    # inner quote, a missing street type and a nine-digit ZIP.
    rows = _rows(spark, [
        dict(accountno="1002", customer_name="SMITH, ANN MARIE", acct_status="Active", street_no="12",
             street_name="OAK", street_type="ST", unit="", zip="291501234", rate_code="RS", city="Ayr"),
        dict(accountno="1001", customer_name='O"NEIL, BO', acct_status="Not Final", street_no="7",
             street_name="ELM", street_type=None, unit="APT 2", zip="29150", rate_code="GS", city="Ayr"),
        dict(accountno="1003", customer_name="ACME WATER", acct_status="Active Not Billed", street_no="1",
             street_name="MILL", street_type="RD", unit=None, zip=None, rate_code=None, city=" Ayr\t"),
        dict(accountno="1004", customer_name="ZED, AL", acct_status="Final", street_no="9"),
    ])
    lines = [r.line for r in reports.mailing_list_lines(reports.mailing_list(rows)).orderBy("rank").collect()]
    parsed = list(csv.reader(io.StringIO("\r\n".join(lines))))
    assert parsed[0] == list(reports.MAILING_HEADER)
    body = parsed[1:]
    assert [r[1] for r in body] == ["ACME WATER", 'O"NEIL', "SMITH"]  # Final accounts get no mail
    assert lines[1].startswith("1003,") and '"O""NEIL"' in lines[2]
    acme, oneil, smith = body
    assert acme[2] == "" and acme[6] == "Ayr" and acme[8] == "" and acme[9] == ""
    assert oneil[5] == "7 ELM  APT 2"  # a missing middle part leaves a double space
    assert (smith[2], smith[3], smith[5], smith[8]) == ("ANN", "MARIE", "12 OAK ST", "29150-1234")


def test_mailing_list_by_primary_contact(spark):
    # Made-up accounts: two meters and an attention line, no primary contact,
    # no contact and no service row, a final account.
    rows = _rows(spark, [
        dict(accountno="1", customer_name="OTHER, NAME", acct_status="Active", street_no="9", rate_code="RS"),
        dict(accountno="2", customer_name="BAKER, BO", acct_status="Active", street_no="7", street_name="ELM",
             street_type="ST", unit="", city="Ayr", rate_code="GS"),
    ])
    meters = [("m1", "GS"), ("m2", "RS")]
    attributes = [("Account Attention Line", "c/o Desk 4"), ("Paperless Billing", "Y")]
    home = ["12", "OAK", "ST", "", "Ayr", "SC", "291501234"]
    contacts = spark.createDataFrame([
        (1, "Active", "Primary Contact", "Adams", "Ann", "", "Accounts Desk", *home, meters, attributes),
        (1, "Active", "Billing Contact", "Zed", "Al", None, None, *home, meters, attributes),
        (2, None, "Billing Contact", "Zed", "Al", None, None, *home, meters[:1], []),
        (3, "Not Final", *[None] * 12, [], []),
        (4, "Final", "Primary Contact", "Cole", "Cy", None, None, *home, meters, []),
    ], "accountno long, account_status string, contact_code string, last_name string, first_name string, middle_name string,"
       " attn string, street_no string, street_name string, street_type string, unit string, city string, state string,"
       " zip string, meters array<struct<meterno:string,rate_code:string>>, attributes array<struct<name:string,value:string>>")
    got = [tuple(r)[1:] for r in reports.contact_mailing_list(contacts, rows).orderBy("rank").collect()]
    ann = (1, "Adams", "Ann", None, "Accounts Desk", "12 OAK ST", "Ayr", "SC", "29150-1234")
    assert got[:2] == [(*ann, "GS", "c/o Desk 4"), (*ann, "RS", "c/o Desk 4")]
    assert got[2][:7] == (2, "BAKER", "BO", None, None, "7 ELM ST", "Ayr") and got[2][9:] == ("GS", None)
    assert [r[0] for r in got[3:]] == [3]


def test_registration_lines(spark):
    regs = spark.createDataFrame([
        (5, dt.datetime(2016, 3, 4, 9, 5, 0), 2016),
        (3, dt.datetime(2016, 3, 4, 9, 5, 0, 120000), 2016),
        (4, dt.datetime(2016, 3, 3, 23, 0, 0), 2016),
        (9, dt.datetime(2015, 1, 1, 0, 0, 0), 2015),
    ], "memberno long, dts timestamp_ntz, meetingyear int")
    got = [r.line for r in reports.meeting_registrations(regs, 2016).orderBy("rank").collect()]
    assert got == ["4,2016-03-03T23:00:00", "5,2016-03-04T09:05:00", "3,2016-03-04T09:05:00.120000"]


def test_extract_quoting(spark):
    # Made-up snapshot row with a NULL, an empty text and an inner quote.
    rows = _rows(spark, [dict(accountno="1", customer_name='A "B"', phone="", location_id="L")])
    line = services.snapshot_csv_lines(rows).first().line
    fields = line.split(",")
    assert fields[0] == '"1"' and fields[1] == "" and fields[10] == '""'
    assert fields[9] == '"A ""B"""'
    assert len(fields) == len(SERVICE_FIELDS)
    assert rows.where(F.col("row_seq") == 1).count() == 1


def test_registrations_of_latest_meeting(spark):
    root = data_root("sf0.001")
    rows = spark.read.parquet(f"{root}/member_annual_meeting.parquet").collect()
    year = max(r.meetingyear for r in rows if r.meetingyear is not None)
    want = sorted((r for r in rows if r.meetingyear == year),
                  key=lambda r: (r.dts is None, r.dts or dt.datetime.min, r.memberno is not None, r.memberno or 0))
    got = reports.meeting_registration_export_job(spark, root).orderBy("rank").collect()
    assert [g.line for g in got] == [f"{r.memberno},{r.dts.isoformat() if r.dts else None}" for r in want]
