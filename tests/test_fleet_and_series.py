"""Reports on the fleet and on series against plain Python, over the archive of the test tables and small made-up rows."""

import collections
import datetime as dt
import statistics
from decimal import ROUND_FLOOR, Decimal

import pytest
from plain_archive import cleaned, floored, means, number, readings, record, records, table
from pyspark.sql import functions as F

from citypulse.functions.positions import hundredth_below, on_map, plain_number
from citypulse.functions.rules import Rule, RuleSet
from citypulse.operators import fleet, series
from citypulse.plans import queries
from citypulse.session import folders_open
from citypulse.sources import archive
from citypulse.sources.stores import MeansStore
from citypulse.sources.tables import read_table

QUARTER = dt.timedelta(minutes=15)
MEANS = "measure string, bucket timestamp, latitude string, longitude string, value double"
RULES = RuleSet([Rule("air", "temperature", "Temperature", True), Rule("air", "battery-level", "Battery level", False), Rule("PARKING", "parking", None, True)])


@pytest.fixture(scope="module")
def known(sf001):
    return records(sf001)


@pytest.fixture(scope="module")
def all_readings(sf001):
    return readings(sf001)


def at(hour, minute=0, day=1):
    return dt.datetime(2026, 3, day, hour, minute)


def close(found, expected):
    """Both dictionaries hold the same keys and nearly the same values."""
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9), key


def archived(spark, *rows):
    """Made-up archive lines of sensors of type ``air`` or ``PARKING``."""
    lines = [("f", '{"title":"%s","tags":"%s","%s":"%s","requesttime":"%s"}' % row, 2026, 3) for row in rows]
    return spark.createDataFrame(lines, "file string, line string, year int, month int")


def test_parking_example(spark):
    lines = archived(spark, *[(bay, "PARKING", "parking", state, f"2026-03-01 {time}:00") for bay, state, time in [
        ("A", "parking", "08:05"), ("B", "parking_off", "08:20"), ("A", "parking_off", "08:40"), ("B", "unknown", "09:00"),
        ("B", "parking", "09:20"), ("B", "parking_off", "09:20"), ("A", "parking_off", "09:21"), ("A", "parking_off", "09:21")]])
    found = fleet.parking_occupancy(archive.record_columns(lines, RULES, ("parking",))).orderBy("bucket").collect()
    assert [tuple(r) for r in found] == [(at(8), 1, 1, 1.0), (at(8, 15), 2, 1, 0.5), (at(8, 30), 2, 0, 0.0), (at(9, 15), 2, 1, 0.5)]


def test_parking_occupancy(spark, sf001, known):
    reports = sorted((r["requesttime"], r["parking"] == "parking", r["title"]) for r in known
                     if r["tags"] == "PARKING" and r.get("title") is not None and r.get("parking") in ("parking", "parking_off"))
    state, expected = {}, {}
    for time, occupied, bay in reports:
        state[bay] = occupied
        expected[floored(time)] = (len(state), sum(state.values()))
    found = {r.bucket: (r.bays, r.occupied) for r in queries.parking_occupancy(spark, sf001).collect()}
    assert found == expected and len(found) > 100


def test_fleet_status(spark, sf001, known):
    types = {tag for tag, field, *_ in table(sf001, "extraction_rules") if field == "battery-level"}
    latest, last, levels = max(r["requesttime"] for r in known), {}, {}
    for r in known:
        title, time = r.get("title"), r["requesttime"]
        if title is not None:
            last[title] = max(time, last.get(title, time))
            level = number(r.get("battery-level")) if r["tags"] in types else None
            if level is not None:
                levels[title] = max(levels.get(title, (time, -level)), (time, -level))
    expected = {t: (time, int((latest - time).total_seconds()), -levels[t][1] if t in levels else None, levels.get(t, (None,))[0]) for t, time in last.items()}
    rows = queries.fleet_status(spark, sf001).collect()
    assert {r.title: (r.last_report, r.silent_s, r.battery, r.battery_time) for r in rows} == expected
    places = {(r.get("title"), r["requesttime"], r["tags"], r.get("latitude"), r.get("longitude")) for r in known}
    assert all((r.title, r.last_report, r.tags, r.latitude, r.longitude) in places for r in rows)


def test_battery_and_last_report_of_different_records(spark):
    lines = archived(spark, ("s", "air", "battery-level", "71 %", "2026-03-01 08:00:00"), ("s", "air", "battery-level", "60 %", "2026-03-01 08:00:00"),
                     ("s", "air", "battery-level", "N/A", "2026-03-01 09:00:00"), ("p", "PARKING", "battery-level", "5 %", "2026-03-01 07:00:00"))
    found = {r.title: (r.last_report, r.silent_s, r.battery, r.battery_time) for r in
             fleet.fleet_status(archive.record_columns(lines, RULES, ("battery-level",))).collect()}
    assert found == {"s": (at(9), 0, 60.0, at(8)), "p": (at(7), 7200, None, None)}


def test_position_drift(spark, sf001, known):
    places = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in known:
        latitude, longitude = r.get("latitude"), r.get("longitude")
        if r.get("title") is not None and latitude and longitude is not None and not _is_zero(longitude):
            places[r["title"]][latitude, longitude].append(r["requesttime"])
    expected = {(title, *place): (len(times), min(times), max(times)) for title, found in places.items() if len(found) > 1 for place, times in found.items()}
    rows = queries.position_drift_report(spark, sf001).collect()
    assert {(r.title, r.latitude, r.longitude): (r.reports, r.first_time, r.last_time) for r in rows} == expected
    assert all((r.latitude_value, r.longitude_value) == (float(r.latitude), float(r.longitude)) for r in rows)


def _is_zero(text):
    try:
        return float(text) == 0
    except ValueError:
        return False


def test_coordinate_texts(spark):
    texts = ["-2.2464", "47.41000", "47.4199", "-2.25", "-0.001", "0", "-0.000", "90", "90.0000001", "-180.001", "180.000", "1e3", " 5", "5.", "", "12\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", hundredth_below(F.col("t")).alias("below"), plain_number(F.col("t")).alias("n"), on_map(F.lit("1"), F.col("t")).alias("lon"), on_map(F.col("t"), F.lit("1")).alias("lat"))
    for r in rows.collect():
        plain = r.t is not None and r.t.strip() == r.t and r.t not in ("1e3", "5.", "")
        exact = Decimal(r.t) if plain else None
        assert r.n == (float(r.t) if plain else None)
        assert r.below == (exact.quantize(Decimal("0.01"), ROUND_FLOOR) if plain else None), r.t
        assert r.lon == (plain and abs(exact) <= 180 and exact != 0) and r.lat == (plain and abs(exact) <= 90), r.t


def test_area_means(spark, sf001, all_readings):
    expected = collections.defaultdict(list)
    for (measure, bucket, latitude, longitude), value in means(cleaned(all_readings, table(sf001, "stats_store"))).items():
        try:
            exact = Decimal(latitude), Decimal(longitude)
        except (TypeError, ArithmeticError):
            continue
        if exact[1]:
            expected[measure, bucket, *(x.quantize(Decimal("0.01"), ROUND_FLOOR) for x in exact)].append(value)
    found = {(r.measure, r.bucket, r.area_latitude, r.area_longitude): (r.series, r.value) for r in queries.area_means(spark, sf001).collect()}
    close(found, {key: (len(v), sum(v) / len(v)) for key, v in expected.items()})


def test_calibration(spark, sf001, all_readings):
    groups = collections.defaultdict(list)
    for (measure, bucket, *place), value in means(all_readings).items():
        groups[measure, bucket].append((tuple(place), value))
    compared = collections.defaultdict(list)
    for (measure, _), found in groups.items():
        city = statistics.median(value for _, value in found)
        for place, value in found if len(found) > 1 else []:
            compared[measure, *place].append((value, city))
    expected = {key: (len(v), *(sum(x) / len(v) for x in zip(*v, strict=True))) for key, v in compared.items()}
    close({(r.measure, r.latitude, r.longitude): (r.buckets, r.own_mean, r.city_mean) for r in queries.calibration_report(spark, sf001).collect()}, expected)


def test_median_of_an_even_number_of_series(spark):
    rows = [("noise", at(8), None if i == 1 else str(i), "1", float(v)) for i, v in enumerate([10, 12, 20, 40])] + [("noise", at(9), None, "1", 7.0)]
    found = {(r.latitude, r.buckets, r.own_mean, r.city_mean) for r in series.calibration_report(spark.createDataFrame(rows, MEANS)).collect()}
    assert found == {("0", 1, 10.0, 16.0), (None, 1, 12.0, 16.0), ("2", 1, 20.0, 16.0), ("3", 1, 40.0, 16.0)}


def plain_gaps(keys):
    """Missing quarter hours by (measure, latitude, longitude, day), with the last one present."""
    buckets = collections.defaultdict(set)
    for measure, bucket, *place in keys:
        buckets[measure, *place].add(bucket)
    latest, days = max(b for found in buckets.values() for b in found), {b.date() for found in buckets.values() for b in found}
    expected = {}
    for key, found in buckets.items():
        bucket = min(found)
        while (bucket := bucket + QUARTER) <= latest:
            if bucket not in found and bucket.date() in days:
                expected.setdefault((*key, bucket.date()), ([], max(found)))[0].append(bucket)
    return expected


def test_series_gaps(spark, sf001, all_readings):
    found = {(r.measure, r.latitude, r.longitude, r.day): (r.missing, r.last_bucket) for r in queries.series_gaps_report(spark, sf001).collect()}
    assert found == plain_gaps(means(all_readings))


def test_gaps_of_a_stopped_series_and_of_the_whole_feed(spark):
    keys = [("noise", at(0, 15 * i, day=1) if i < 4 else at(1, day=1), None, "1") for i in (0, 1, 3)]
    keys += [("noise", at(h, m, day=d), "2", "1") for d in (1, 2, 4) for h in range(24) for m in (0, 15, 30, 45) if (d, h) < (4, 5)]
    rows = spark.createDataFrame([(*k, 1.0) for k in keys], MEANS)
    found = {(r.measure, r.latitude, r.longitude, r.day): (r.missing, r.last_bucket) for r in series.series_gaps(rows).collect()}
    assert found == plain_gaps(keys) and {key[3].day for key in found} == {1, 2, 4}
    assert series.series_gaps(rows.limit(0)).collect() == []


def test_gaps_read_the_means_once(spark):
    rows = spark.createDataFrame([("noise", at(h), "2", "1", 1.0) for h in (1, 3)], MEANS)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    found = series.series_gaps(rows.mapInArrow(counted, rows.schema), 60).collect()
    assert [r.missing for r in found] == [[at(2)]] and reads.value == 2


def test_audit(spark, sf001, all_readings):
    stored = {(m, b, la, lo): v for m, b, la, lo, v in table(sf001, "means_store")}
    computed = means(cleaned(all_readings, table(sf001, "stats_store")))
    rows = queries.means_store_audit(spark, sf001).collect()
    assert len(rows) == len(stored.keys() | computed.keys())
    for r in rows:
        old, new = (found.get((r.measure, r.bucket, r.latitude, r.longitude)) for found in (stored, computed))
        status = "archive_only" if old is None else "stored_only" if new is None else "same" if abs(old - new) <= 1e-6 * max(1, abs(new)) else "stale"
        assert (r.stored, r.status) == (old, status) and r.computed == pytest.approx(new)


def test_audit_finds_nothing_after_the_means_job(spark, sf001, scratch):
    fresh = queries.quarter_means_job(spark, sf001)
    store = MeansStore(spark, f"{scratch}/means").create(fresh)
    audit = series.means_audit(store.read(), queries._cleaned_means(spark, sf001))
    assert {r.status for r in audit.select("status").distinct().collect()} == {"same", "stored_only"}


def test_map_request_with_bounds_of_each_measure(spark):
    points = spark.createDataFrame([("noise", at(8), "1", "2", 50.0), ("noise", at(8), "1", "3", 90.0), ("light", at(8), "1", "2", 5.0), ("temperature", at(8), "1", "2", 5.0)], MEANS)
    stats = spark.createDataFrame([("noise", 1.0, 25.0), ("temperature", 1.0, 5.0)], "measure string, mean double, stddev double")
    display = spark.createDataFrame([("noise", 0.0, 90.0, ""), ("light", 0.0, 9.0, " lux"), ("temperature", -10.0, 45.0, " ºC")], "measure string, low double, high double, unit string")
    from citypulse.operators import results
    found = {r.measure: (r.points, r.collection) for r in results.map_request_by_measure_bounds(points, stats, display).collect()}
    assert found.keys() == {"noise", "temperature"} and found["noise"][0] == 1 and '"description":"50.0"' in found["noise"][1]
    assert found["temperature"] == next((r.points, r.collection) for r in results.map_request(points, stats).collect() if r.measure == "temperature")


def test_archive_keeps_numbers_as_written(spark):
    line = ('{"title":"s","tags":"air","temperature":"1.50 C","floor":2.50,"big":1e2,"less":-0.0,"list":[1, 2.5],"in":{"a":1},"note":"a \\"3\\": 4",'
            '"none":null,"yes":true,"requesttime":"2026-03-01 08:00:00"}')
    rows = spark.createDataFrame([("f", line, 2026, 3)], "file string, line string, year int, month int")
    found = archive.archive_records(rows, RULES).first()
    assert found.fields == {"temperature": "1.50 C"}
    assert found.extra == {"floor": "2.50", "big": "1e2", "less": "-0.0", "list": "[1,2.5]", "in": '{"a":1}', "note": 'a "3": 4', "none": None, "yes": "true"}


def test_unparsed_values_count_only_present_fields(spark, sf001, known):
    expected = collections.Counter()
    for tag, field in {(tag, field) for tag, field, _, numeric in table(sf001, "extraction_rules") if numeric and field}:
        texts = [r[field] for r in known if r["tags"] == tag and type(r.get(field)) is str]
        bad = sum(t not in ("parking", "parking_off") if field == "parking" else number(t) is None for t in texts)
        expected[tag, field, len(texts), bad] += 1
    assert collections.Counter(map(tuple, queries.unparsed_values_report(spark, sf001).collect())) == expected


def test_rows_are_not_sorted_by_folder_while_folders_stay_open(spark, scratch):
    spark.sql(f"CREATE TABLE folders_open (id LONG, day LONG) USING parquet PARTITIONED BY (day) LOCATION '{scratch}/days'")

    def plan():
        return spark.sql("EXPLAIN INSERT INTO folders_open SELECT id, id % 40 AS day FROM range(400)").first()[0]

    assert "Sort" in plan()
    with folders_open(spark):
        assert "Sort" not in plan()
        spark.sql("INSERT INTO folders_open SELECT id, id % 40 AS day FROM range(400)")
    assert "Sort" in plan() and spark.table("folders_open").where("day = id % 40").count() == 400


def test_compaction(spark, sf001, scratch):
    rules = RuleSet.from_df(read_table(spark, sf001, "extraction_rules"))
    lines = read_table(spark, sf001, "archive_lines")
    found = []
    for _ in range(2):  # running again doubles nothing
        archive.compact_archive(lines, rules, f"{scratch}/compact")
        found.append((archive.compacted_records(spark, f"{scratch}/compact").collect(), archive.compacted_quarantine(spark, f"{scratch}/compact").collect()))
    distinct = lines.distinct().collect()
    usable = [r for r in (record(line.line) for line in distinct) if r]
    for rows, bad in found:
        assert len(rows) + len(bad) == len(distinct) and len(rows) == len(usable) and bad
        assert collections.Counter((r.day, r.request_time, r.title) for r in rows) == collections.Counter(
            (r["requesttime"].date(), r["requesttime"], r.get("title")) for r in usable)
        assert {(r.file, r.line) for r in bad} == {(r.file, r.line) for r in distinct if not record(r.line)} and all(r.reason for r in bad)
    files = spark.read.parquet(f"{scratch}/compact").inputFiles()
    assert len(files) <= len({r.day for r in found[0][0]}) + 1


def test_text_archive_is_read_with_its_folders(spark, scratch):
    lines = archived(spark, ("s", "air", "note", "a\\r b", "2026-03-01 08:00:00"), ("t", "air", "note", "", "2026-04-01 08:00:00"))
    archive.write_archive(archive.archive_records(lines, RULES), f"{scratch}/archive")
    found = archive.read_archive(spark, f"{scratch}/archive")
    archive.compact_archive(found.union(found), RULES, f"{scratch}/compact")
    assert {(r.year, r.month) for r in found.collect()} == {(2026, 3), (2026, 4)}
    assert {(r.day, r.title) for r in archive.compacted_records(spark, f"{scratch}/compact").collect()} == {(dt.date(2026, 3, 1), "s"), (dt.date(2026, 4, 1), "t")}
    assert archive.compacted_records(spark, f"{scratch}/compact").count() == 2


def test_correlations(spark, sf001):
    areas = collections.defaultdict(dict)
    for r in queries.area_means(spark, sf001).collect():
        areas[r.bucket, r.area_latitude, r.area_longitude][r.measure] = r.value
    pairs = collections.defaultdict(list)
    for found in areas.values():
        for a in found:
            for b in found:
                if a < b:
                    pairs[a, b].append((found[a], found[b]))
    rows = {(r.measure_a, r.measure_b): (r.meetings, r.correlation) for r in queries.measure_correlations(spark, sf001).collect()}
    assert rows.keys() == pairs.keys() and rows
    for key, values in pairs.items():
        a, b = zip(*values, strict=True)
        varies = len(values) > 1 and max(a) - min(a) > 1e-6 and max(b) - min(b) > 1e-6
        assert rows[key] == (len(values), pytest.approx(statistics.correlation(a, b), abs=2e-6) if varies else None)


def test_correlation_example(spark):
    rows = [(m, at(8, 15 * i), Decimal("1.00"), Decimal("2.00"), 1, v) for i in range(3) for m, v in (("b", 2.0 * i), ("a", 1.0 * i), ("c", 5.0))] + [("d", at(8), Decimal("1.00"), Decimal("2.00"), 1, 4.0)]
    areas = spark.createDataFrame(rows, "measure string, bucket timestamp, area_latitude decimal(5,2), area_longitude decimal(5,2), series long, value double")
    found = {tuple(r) for r in series.measure_correlations(areas).collect()}
    assert found == {("a", "b", 3, 1.0), ("a", "c", 3, None), ("b", "c", 3, None), ("a", "d", 1, None), ("b", "d", 1, None), ("c", "d", 1, None)}
