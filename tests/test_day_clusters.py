"""Day labels for the calendar, and days lined up with centroids, over small made-up profiles."""

import datetime as dt
from citypulse.plans import jobs
from citypulse.sources.stores import ProfileTables

DAY = dt.date(2026, 3, 1)


def tables(spark):
    days = [("noise", DAY, [1.0, 2.0, 3.0]), ("noise", dt.date(2026, 3, 2), [9.0, 9.0, 9.0]), ("light", DAY, [1.0, 1.0, 1.0])]
    centers = [("noise", 1, [1.0, 2.0, 2.0]), ("noise", 2, [8.0, 8.0, 8.0]), ("noise", 2, [8.0, 8.0, 8.0])]
    return spark.createDataFrame(days, "measure string, day date, values array<double>"), spark.createDataFrame(centers, "measure string, cluster_id int, values array<double>")


def test_earlier_days_stay_in_the_history(spark, scratch):
    days, centers = tables(spark)
    store, later = ProfileTables(spark, f"{scratch}/history"), dt.date(2026, 3, 2)
    earlier = dt.date(2026, 2, 28)
    store.write("day_profiles", spark.createDataFrame([(earlier, [0.0] * 3, "noise"), (DAY, [0.0] * 3, "noise")], jobs.DAYS))
    store.write("day_clusters", spark.createDataFrame([(DAY, 7, "noise"), (DAY, 5, "light"), (earlier, 4, "heat")], jobs.DAY_LABELS))
    expected = {("noise", earlier, None, (0, 0, 0)), ("noise", DAY, 1, (1, 2, 3)), ("noise", later, 2, (9, 9, 9)),
                ("light", DAY, 5, (1, 1, 1)), ("heat", earlier, 4, None)}
    for _ in range(2):  # running again changes nothing
        found = jobs.day_history_job(days, centers, store).collect()
        assert {(r.measure, r.day, r.cluster_id, r["values"] and tuple(r["values"])) for r in found} == expected and len(found) == 5
