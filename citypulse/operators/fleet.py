"""The sensor fleet as the archive shows it: parking bays, last reports, changes of position and routes.

All of these take records with columns (see ``archive.record_columns``). Late
records count by their poll time, whatever folder they were written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.mapstyle import line_feature
from citypulse.functions.positions import distance_km, on_map, plain_number
from citypulse.functions.rules import RuleSet
from citypulse.functions.timeslots import DEFAULT_WIDTH_MINUTES, floor_time
from citypulse.functions.values import leading_number, parking_value
from citypulse.operators.ingest import PARKING_TAG
from citypulse.operators.results import has_position
from citypulse.session import stored

BATTERY_FIELD = "battery-level"
#: Sensor types that report this field are vehicles.
SPEED_FIELD = "speed"


def parking_occupancy(records: DataFrame, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Parking bays known and occupied at the end of each quarter hour in which any bay reported.

    ``records`` needs the field ``parking``. The archive holds only changes, so a
    bay keeps its last state until its next report; of disagreeing reports of
    one time, occupied counts. Each bay's reports are first reduced to its last
    state per quarter hour, then to changes of +1 and -1. Only the running total
    over all quarter hours, at most 35,136 rows a year, is made in one task.
    """
    reports = records.where((F.col("tags") == PARKING_TAG) & F.col("title").isNotNull()).select(
        "title", "request_time", parking_value(F.col("parking")).cast("int").alias("occupied")).where("occupied is not null")
    last = reports.groupBy("title", floor_time(F.col("request_time"), width_minutes).alias("bucket")).agg(
        F.max(F.struct("request_time", "occupied"))["occupied"].alias("occupied"))
    before = F.lag("occupied").over(Window.partitionBy("title").orderBy("bucket"))
    changes = last.select("bucket", before.isNull().cast("int").alias("new_bay"), (F.col("occupied") - F.coalesce(before, F.lit(0))).alias("change"))
    per_bucket = changes.groupBy("bucket").agg(F.sum("new_bay").alias("new_bays"), F.sum("change").alias("change"))
    so_far = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    return per_bucket.select("bucket", F.sum("new_bays").over(so_far).alias("bays"), F.sum("change").over(so_far).alias("occupied")) \
        .withColumn("share", F.col("occupied") / F.col("bays"))


def fleet_status(records: DataFrame) -> DataFrame:
    """Each sensor's last report, its silence since then in seconds, and the last battery level it sent.

    ``records`` needs the field ``battery-level``. The silence is measured
    against the latest record of the whole archive. A report without a readable
    battery level leaves the earlier one in place.
    """
    battery = leading_number(F.col(BATTERY_FIELD))
    level = F.when(battery.isNotNull(), F.struct(F.col("request_time").alias("time"), (-battery).alias("less")))
    sensors = stored(records.groupBy("title").agg(
        F.max(F.struct("request_time", "tags", "latitude", "longitude")).alias("last"), F.max(level).alias("battery")), "fleet-status")
    latest = sensors.agg(F.max(F.unix_seconds("last.request_time"))).first()[0]
    silent = F.lit(latest).cast("long") - F.unix_seconds("last.request_time")
    return sensors.where("title is not null").select(
        "title", "last.tags", "last.latitude", "last.longitude", F.col("last.request_time").alias("last_report"), silent.alias("silent_s"),
        (-F.col("battery.less")).alias("battery"), F.col("battery.time").alias("battery_time"))


def position_drift(records: DataFrame) -> DataFrame:
    """Every position of the sensors that reported from more than one, with its number of reports and its first and last time.

    Positions are compared as text. Equal numbers in different texts are one
    place spelt differently; different numbers mean that the sensor moved.
    """
    positions = stored(records.where(F.col("title").isNotNull() & has_position()).groupBy("title", "latitude", "longitude").agg(
        F.count("*").alias("reports"), F.min("request_time").alias("first_time"), F.max("request_time").alias("last_time")), "sensor-positions")
    place = F.struct("latitude", "longitude")
    changing = positions.groupBy("title").agg((F.min(place) != F.max(place)).alias("changes")).where("changes").select("title")
    return positions.join(changing, "title", "left_semi").select(
        "*", plain_number(F.col("latitude")).alias("latitude_value"), plain_number(F.col("longitude")).alias("longitude_value"))


def vehicle_routes(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Each vehicle's route per day: its points in order of time, its length and a GeoJSON line for the map.

    Only records at a place on earth count. Points of one time go by latitude,
    then longitude, and a vehicle that stands still adds one point. Repeated
    records are dropped before the shuffle. A group is one vehicle's day, whose
    points the route itself has to hold.
    """
    vehicles = [tag for tag in rules.tags if SPEED_FIELD in rules.fields_of(tag)]
    latitude, longitude = F.col("latitude"), F.col("longitude")
    placed = records.where(F.col("tags").isin(*vehicles) & F.col("title").isNotNull() & on_map(latitude, longitude))
    north = plain_number(latitude)
    north = F.when(north == 0, 0.0).otherwise(north)  # a negative zero would be a point of its own
    point = F.struct("request_time", north.alias("latitude"), plain_number(longitude).alias("longitude"))
    days = placed.groupBy("title", F.to_date("request_time").alias("day")).agg(
        F.array_sort(F.collect_set(point)).alias("seen"), F.min("request_time").alias("first_time"), F.max("request_time").alias("last_time"))

    def moved(p, i):
        before = F.get("seen", i - 1)
        return (i == 0) | (before["latitude"] != p["latitude"]) | (before["longitude"] != p["longitude"])

    routes = days.withColumn("path", F.filter("seen", moved)).where(F.size("path") > 1)
    steps = F.transform(F.slice("path", F.lit(2), F.size("path") - 1), lambda p, i: distance_km(F.get("path", i), p))
    line = F.transform("path", lambda p: F.array(p["longitude"], p["latitude"]))
    return routes.select("title", "day", F.size("path").cast("long").alias("points"), "first_time", "last_time",
                         F.aggregate(steps, F.lit(0.0), lambda total, km: total + km).alias("length_km"), line_feature(line, F.col("title")).alias("route"))
