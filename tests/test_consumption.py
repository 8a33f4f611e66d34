"""Consumption, reliability, member and route jobs against their reference SQL,
and their rules on small made-up rows."""

import datetime as dt

import pytest

from gridmart.plans import (
    billing, billing_sql, consumption, consumption_sql, members, members_sql, reliability, routes, weather, weather_sql)
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (consumption.usage_exceptions_job, consumption_sql.USAGE_EXCEPTIONS_SQL),
    (consumption.missed_read_estimates_job, consumption_sql.MISSED_READ_ESTIMATES_SQL),
    (consumption.meter_weather_response_job, consumption_sql.METER_WEATHER_RESPONSE_SQL),
    (consumption.energy_balance_monthly_job, consumption_sql.ENERGY_BALANCE_MONTHLY_SQL),
    (reliability.outage_saidi_monthly_job, consumption_sql.OUTAGE_SAIDI_MONTHLY_SQL),
    (reliability.outage_major_event_days_job, consumption_sql.OUTAGE_MAJOR_EVENT_DAYS_SQL),
    (consumption.power_bill_corrections_job, consumption_sql.POWER_BILL_CORRECTIONS_SQL),
    (consumption.closed_account_usage_job, consumption_sql.CLOSED_ACCOUNT_USAGE_SQL),
    (members.duplicate_contacts_job, members_sql.DUPLICATE_CONTACTS_SQL),
    (members.meeting_turnout_job, members_sql.MEETING_TURNOUT_SQL),
    (routes.overdue_meter_reads_job, members_sql.OVERDUE_METER_READS_SQL),
    (weather.weather_station_coverage_job, weather_sql.WEATHER_STATION_COVERAGE_SQL),
    (billing.billing_reconciliation_job, billing_sql.BILLING_RECONCILIATION_SQL),
    (billing.billing_cycle_lag_job, billing_sql.BILLING_CYCLE_LAG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


FILES = "file_id long, name string, modified_at timestamp, body string"


def test_settings_are_checked_and_found_by_time(spark):
    # Made-up settings; some are broken on purpose.
    def doc(counties, counts):
        return f'{{"counties": [{counties}], "counts": [{counts}]}}'

    east, count = '{"id": 1, "name": "East"}', '{"name": "East", "count": %s}'
    docs = [(1, utc(2016, 1, 1), doc(east, count % 100)), (2, utc(2016, 1, 2), doc(east, count % 50)),
            (3, utc(2016, 1, 2), doc(east, count % 25)), (4, utc(2016, 1, 3), doc(east, count % 10)[:-5]),
            (5, utc(2016, 1, 3), doc(east, count % 0)), (6, utc(2016, 1, 3), doc(east, '{"name": "West", "count": 5}')),
            (7, utc(2016, 1, 3), doc(east + "," + east, count % 10)), (8, utc(2016, 1, 3), doc('{"id": 1}', count % 10)),
            (9, utc(2016, 1, 3), "[]"), (10, utc(2016, 1, 3), doc(east, count % '"10"')), (11, utc(2016, 1, 3), doc("", count % 10))]
    files = spark.createDataFrame([(i, "outage-settings_x.json", at, body) for i, at, body in docs], FILES)
    valid, rejected = reliability.outage_settings(files)
    assert {r.file_id for r in valid.collect()} == {1, 2, 3}
    assert {r.file_id: r.reason for r in rejected.collect()} == {
        4: "malformed", 5: "bad_counts", 6: "missing_count", 7: "repeated_name", 8: "bad_counties", 9: "malformed",
        10: "bad_counts", 11: "bad_counties"}
    polls = spark.createDataFrame([(i, at, '{"Areas": [{"County": "East", "Count": 2}]}') for i, at in enumerate(
        [utc(2015, 12, 31), utc(2016, 1, 1), utc(2016, 1, 1, 23), utc(2016, 1, 2), utc(2016, 1, 9)])],
        "poll_id long, polled_at timestamp, payload string")
    served = {r.poll_id: r.counties[0].served for r in reliability.with_settings(polls, valid).collect()}
    assert served == {1: 100, 2: 100, 3: 25, 4: 25}
    total = {r.name: (r.meter_minutes, r.saidi_minutes) for r in reliability.outage_saidi_monthly(polls, files).collect()}
    minutes = 24 * 60
    want = 2 * minutes * 8, 2 * minutes / 100 + 2 * minutes * 7 / 25
    assert total["East"] == pytest.approx(want) and total[None] == pytest.approx(want)


def test_unreadable_power_bills_are_listed(spark):
    # Made-up bills of a February, all but the first one damaged.
    lines = [f"2015-02-{d:02},10.5,1" for d in range(1, 29)]
    head = ["Delivery Point: DP-1", "Period: 2015-02", "Date,kWh,kW"]
    whole = "\n".join(head + lines) + "\n"
    bodies = [whole, whole[:-1], whole[:-9], "", "\n".join(head + lines[:-1]) + "\n", whole.replace("10.5", "x", 1),
              whole.replace("Period", "period"), "\n".join(head + lines[1:] + lines[1:2]) + "\n", "\n".join(head) + "\n"]
    good, bad = consumption.power_bills(spark.createDataFrame(
        [(i, "DP-1_2015-02.txt", utc(2015, 3, 1), b) for i, b in enumerate(bodies)], FILES))
    assert [(r.file_id, len(r.days)) for r in good.collect()] == [(0, 28)]
    assert {r.file_id: r.reason for r in bad.collect()} == {
        1: "cut_short", 2: "cut_short", 3: "bad_header", 4: "missing_days", 5: "bad_line", 6: "bad_header", 7: "missing_days", 8: "missing_days"}


def test_names_one_character_apart(spark):
    # Made-up people at one address.
    people = [(1, "Ann", "Marsh"), (2, "ann ", "MARCH"), (3, "Ann", "Mars"), (4, "Ann", "Ma"), (5, "Ann", "aM"), (6, "Ann", "Bo"), (7, "Ann", "Bob"),
              (8, "Ann", "B"), (9, "Ann", ""), (10, "Jo", "Marsh"), (11, "Ann", "Xyz"), (12, "Ann", "Xzy"), (1, "Ann", "Marsh")]
    rows = spark.createDataFrame([(i, i, f, n, "1", "Main", "St", None, "Y", "SC", "") for i, f, n in people],
                                 "accountno long, contact_id long, first_name string, last_name string, street_no string, street_name string, "
                                 "street_type string, unit string, city string, state string, zip string")
    got = {r.contact_id: (r.group_id, r.contacts, r.accounts) for r in members.duplicate_contacts(rows).collect()}
    assert got == {**{i: (1, 3, 3) for i in (1, 2, 3)}, **{i: (6, 3, 3) for i in (6, 7, 8)}}


def test_route_stops_and_weather_without_days(spark):
    reads = spark.createDataFrame([("1", dt.datetime(2016, 1, 1, 9)), ("2", dt.datetime(2016, 3, 1))], "meterno string, reading_date timestamp_ntz")
    rows = spark.createDataFrame([(1, "1", "A", "2"), (2, "2", "A", "1"), (3, "3", "A", "10"), (4, "3", None, "1"), (5, "4", "B", "1")],
                                 "row_seq long, meterno string, meter_book string, book_sequence string")
    got = {r.meterno: (r.stop, r.days_unread) for r in routes.overdue_meter_reads(rows, reads, dt.date(2016, 3, 1)).collect()}
    # Meter 2 was read on the day of the list, which doesn't count yet.
    assert got == {"2": (1, None), "3": (2, None), "1": (3, 60), "4": (1, None)}
    periods = spark.createDataFrame([(1, "1", 5.0, dt.date(2016, 1, 1), dt.date(2016, 2, 1))], "accountno long, meterno string, daily double, opened date, closed date")
    days = spark.createDataFrame([], "obs_date date, t_mean double")
    assert consumption.meter_weather_response(periods, days).count() == 0


def test_estimates_beat_the_last_period(spark):
    """Summed errors are at most 85 % of those of repeating the last daily use."""
    root = data_root("sf0.01")
    periods = consumption._billed_usage(spark, root).toPandas().sort_values(["closed_at", "tometerreadingid"])
    periods["month"] = [d.replace(day=1) for d in periods["closed"]]
    found = consumption.missed_read_estimates_job(spark, root).toPandas().set_index("tometerreadingid")
    error = plain = 0.0
    for _, meter in periods.groupby(["accountno", "meterno"]):
        for p in meter[meter["closed"] >= consumption.ESTIMATED_SINCE].itertuples():
            earlier = meter[meter["month"] < p.month]
            assert (p.tometerreadingid in found.index) == (len(earlier) > 0)
            if len(earlier):
                error += abs(found.estimate[p.tometerreadingid] - float(p.usage))
                plain += abs(earlier["daily"].iloc[-1] * p.days - float(p.usage))
    assert error <= 0.85 * plain and (found.estimate >= 0).all()
