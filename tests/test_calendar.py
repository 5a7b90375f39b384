"""Calendar columns against Python's own calendar, on made-up dates."""
import calendar
import datetime as dt

import pytest

from tidepool.plans import dated

NOW = dt.datetime(2026, 7, 1, 12)
GOOD = {"2020-2-29 0:0:0": dt.datetime(2020, 2, 29), "1999-12-31 23:59:59": dt.datetime(1999, 12, 31, 23, 59, 59),
        "2026-07-01 12:00:00": NOW, "2026-7-8 1:2:3": dt.datetime(2026, 7, 8, 1, 2, 3), "1955-01-31 6:00:00": dt.datetime(1955, 1, 31, 6)}
BAD = [None, "", "2021-2-29 0:0:0", "2021-02-28", "2021-02-28 24:00:00", "2021-02-28 1:2:3 x", "28/2/2021 1:2:3"]


def months_until_now(date):
    months = (NOW.year - date.year) * 12 + NOW.month - date.month
    if date.day == NOW.day:
        return float(months)
    seconds = (NOW.day - date.day) * 86400 + (NOW - NOW.replace(hour=0)).seconds - (date.hour * 3600 + date.minute * 60 + date.second)
    return months + seconds / (31 * 86400)


def features(date):
    day = date.date()
    years_on = day.replace(year=day.year + 65, day=min(day.day, calendar.monthrange(day.year + 65, day.month)[1]))
    return {"date_time": date, "Month": calendar.month_name[day.month], "day_name": calendar.day_name[day.weekday()],
            "add_10days": day + dt.timedelta(10), "date_to_string": f"{day.day}/{day.month}/{day.year} {date.hour}:{date.minute}:{date.second}",
            "days_diff": (NOW.date() - day).days, "convert_datetime_to_unixtime": calendar.timegm(date.timetuple()),
            "no_of_months": pytest.approx(months_until_now(date), abs=1e-8), "65_birth_date": years_on,
            "last_day_of_month": day.replace(day=calendar.monthrange(day.year, day.month)[1]),
            "next_wednesday": day + dt.timedelta((1 - day.weekday()) % 7 + 1)}


def test_calendar_features(spark):
    fixed = {"system_date_time": NOW, "system_date": NOW.date(), "unix_timestamp": calendar.timegm(NOW.timetuple()), "str_to_date": dt.date(2020, 12, 31),
             "unix_time_to_str": "2026-07-01 12:00:00", "subtract_24hrs": NOW - dt.timedelta(1), "day_": 1, "extract_hr_from_date": 12,
             "extract_minute": 0, "extract_date": NOW.date(), "day_of_week": 4, "day_of_month": 1, "day_of_year": 182}
    got = dated.calendar_features(spark.createDataFrame([(t,) for t in [*GOOD, *BAD]], "date string")).collect()
    assert len(got) == len(GOOD) + len(BAD)
    for row in got:
        wanted = features(GOOD[row["date"]]) if row["date"] in GOOD else dict.fromkeys(features(NOW))
        assert row.asDict() == {"date": row["date"], **fixed, **wanted}


def test_unreadable_dates_are_set_aside(spark, tmp_path):
    rows = spark.createDataFrame(list(enumerate([*GOOD, *BAD])), "id int, date string")
    assert [r["date"] for r in dated.split_invalid_dates(rows, f"{tmp_path}/rejects").orderBy("id").collect()] == list(GOOD)
    rejects = {r["date"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/rejects").collect()}
    assert rejects == {text: "null" if text is None else "unparsable" for text in BAD}
