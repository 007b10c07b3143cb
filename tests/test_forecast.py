"""Seasonal production forecast against hand-computed values."""
from lensmeter.operators.forecast import seasonal_forecast

DAY = 86_400_000
SLOT = 600_000


def test_periodic_lab_is_forecast_exactly(spark):
    now = 100 * DAY
    # Lab P makes 2 jobs in slot 3 and 1 job in slot 5 of every day; lab Q made one job 3 days ago.
    rows = [("P", now - d * DAY + 3 * SLOT + k) for d in range(1, 15) for k in (1, 2)]
    rows += [("P", now - d * DAY + 5 * SLOT) for d in range(1, 15)]
    rows += [("Q", now - 3 * DAY + 4 * SLOT)]
    events = spark.createDataFrame(rows, "lab string, timestamp bigint")
    got = {(r.lab, r.bucket_start.hour * 6 + r.bucket_start.minute // 10): r.forecast
           for r in seasonal_forecast(events, now, 6 * 3_600_000, days=14, level_hours=None).collect()}
    assert len(got) == 2 * 36
    assert got[("P", 3)] == 2.0 and got[("P", 5)] == 1.0 and got[("P", 4)] == 0.0
    assert abs(got[("Q", 4)] - 1 / 14) < 1e-12
    scaled = {(r.lab, r.bucket_start.hour * 6 + r.bucket_start.minute // 10): r.forecast
              for r in seasonal_forecast(events, now, 6 * 3_600_000, days=14, level_hours=24).collect()}
    # P's last day matches its profile, so scaling leaves it unchanged; Q was quiet, so it goes to 0.
    assert scaled[("P", 3)] == 2.0 and scaled[("Q", 4)] == 0.0
