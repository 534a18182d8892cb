"""The response model never learns from outcomes nobody knew when a reminder was sent."""

from datetime import date, datetime

from carecadence.operators import models
from carecadence.settings import RunSettings
from carecadence.sources import schemas

S = RunSettings(as_of=date(2024, 1, 29), template_id="click")


def test_only_closed_follow_up_windows_count(spark):
    # Made-up sends to one mother: the second falls into the first one's open window, the third after it.
    days = [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 29)]
    ledger = spark.createDataFrame([("p", "M-1", "n", "0811", "click", "sent", datetime(d.year, d.month, d.day, 9)) for d in days],
                                   schemas.LEDGER)
    visits = spark.createDataFrame([{"observation_id": "o", "patient_id": "p", "visit_date": "2024-01-10",
                                     "last_updated": datetime(2024, 1, 11)}], schemas.OBSERVATIONS)
    got = {r["send_date"]: (r["patient_sends_before"], r["patient_followup_rate_before"])
           for r in models.response_features(ledger, visits, S).collect()}
    assert got == {days[0]: (0.0, 0.5), days[1]: (0.0, 0.5), days[2]: (2.0, 2.5 / 3)}
