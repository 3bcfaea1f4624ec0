"""Checks of what is stored: how loads grew the history, whether the archive holds all that landed, and which readings fit no neighbour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrollup.functions.numeric import SUM_TYPE, micros, ratio_rounded
from wxrollup.operators.choose import DAY_KEYS
from wxrollup.operators.documents import daily_summary
from wxrollup.operators.validate import classify, decode_body
from wxrollup.plans.locations import coordinates_ok
from wxrollup.plans.sql import CLASSIFIED_REPLIES_CTE, CLASSIFY_CTE, DAILY_CTE, micros as sql_micros, rounded
from wxrollup.schemas import REPORT_COLUMNS
from wxrollup.sources import tables
from wxrollup.sources.landing import landed_day, landed_location

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 250.0


# --------------------------------------------------------------------------- history_growth

def growth(loads: DataFrame) -> DataFrame:
    """Per load and Date: rows appended, how many were stored before, and all rows of that Date afterwards.

    The first load of each (Date, City) and of each whole row, with the rows
    it appended, make an index. What a load appended less what was new with it
    was known before, so no row is compared with the rows of other loads.
    """
    when = loads.groupBy("load_id").agg(F.min("loaded_at").alias("loaded_at"))
    rows = loads.groupBy("load_id", *REPORT_COLUMNS).agg(F.count("*").alias("n")).join(when, "load_id")
    order = F.struct("loaded_at", "load_id")

    def new(keys: list[str], name: str) -> DataFrame:
        own = rows.groupBy("load_id", "loaded_at", *keys).agg(F.sum("n").alias("n"))
        first = own.groupBy(*keys).agg(F.min(F.struct("loaded_at", "load_id", "n")).alias("f"))
        return first.groupBy(F.col("f.load_id").alias("load_id"), "Date").agg(F.sum("f.n").alias(name))

    days = rows.groupBy("load_id", "loaded_at", "Date").agg(F.sum("n").alias("n_rows"))
    for keys, name in ((["Date", "City"], "new_keys"), (REPORT_COLUMNS, "new_rows")):
        found = new(keys, name).withColumnsRenamed({"load_id": "l", "Date": "d"})
        days = days.join(found, (F.col("load_id") == F.col("l")) & F.col("Date").eqNullSafe(F.col("d")), "left").drop("l", "d")
    so_far = Window.partitionBy("Date").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return days.select("load_id", "Date", "loaded_at", "n_rows", (F.col("n_rows") - F.coalesce("new_keys", F.lit(0))).alias("n_known"),
                       (F.col("n_rows") - F.coalesce("new_rows", F.lit(0))).alias("n_identical"), F.sum("n_rows").over(so_far).alias("total_rows"))


def history_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each load appended to the history per day, and how many were stored before."""
    return growth(tables.history_loads(spark, data_dir))


_COLUMNS = ", ".join(f'"{c}"' for c in REPORT_COLUMNS)
HISTORY_GROWTH_SQL = f"""
WITH w AS (SELECT *, min(loaded_at) OVER (PARTITION BY load_id) AS began FROM history_loads),
k AS (SELECT *, min((began, load_id)) OVER (PARTITION BY "Date", "City") AS first_key, min((began, load_id)) OVER (PARTITION BY {_COLUMNS}) AS first_row FROM w),
g AS (SELECT load_id, "Date", began AS loaded_at, count(*) AS n_rows, count(*) FILTER (WHERE first_key < (began, load_id)) AS n_known,
             count(*) FILTER (WHERE first_row < (began, load_id)) AS n_identical FROM k GROUP BY load_id, "Date", began)
SELECT *, CAST(sum(n_rows) OVER (PARTITION BY "Date" ORDER BY loaded_at, load_id) AS BIGINT) AS total_rows FROM g"""


# --------------------------------------------------------------------------- landing_archive_check

def series_digest() -> Column:
    """A digest of the decoded series: equal for equal numbers and nulls in equal places, however the document was written."""
    plain = [F.transform(c, lambda x: x + F.lit(0.0)).alias(c) for c in ("temperature_2m", "precipitation")]      # -0.0 as 0.0
    return F.sha2(F.to_json(F.struct(*plain)), 256)


def compare_landing(landed: DataFrame, responses: DataFrame) -> DataFrame:
    """Per location-day with a usable document on either side: whether the archive holds the landed series.

    Documents shrink to digests before they move, and equal ones to a single row.
    """
    canonical = F.format_string("landing/location_id=%d/weather_date-%s.json", "location_id", F.date_format("obs_date", "yyyy-MM-dd"))
    files = (landed.select("path", "landed_at", "content", landed_location(F.col("path")).alias("location_id"),
                           landed_day(F.col("path")).alias("obs_date")).where(F.col("path") == canonical))
    decoded = decode_body(files, body="content").select(
        *DAY_KEYS, "landed_at", F.when(F.col("body_reason").isNull(), series_digest()).alias("digest"))
    latest = (decoded.groupBy(*DAY_KEYS).agg(F.max(F.struct("landed_at", "digest"))["digest"].alias("digest"))
              .select(*DAY_KEYS, "digest", F.lit(True).alias("landing")))
    replies = classify(responses.select(*DAY_KEYS, "status", "body")).select(
        *DAY_KEYS, F.when(F.col("reason").isNull(), series_digest()).alias("digest"), F.lit(False).alias("landing"))
    sides = latest.union(replies).groupBy(*DAY_KEYS, "digest").agg(F.max("landing").alias("landing"), F.max(~F.col("landing")).alias("archive"))
    usable = F.col("digest").isNotNull()
    found = sides.groupBy(*DAY_KEYS).agg(
        F.max(usable & F.col("landing")).alias("landing"), F.max(usable & F.col("archive")).alias("archive"),
        F.max(usable & F.col("landing") & F.col("archive")).alias("both"))
    status = (F.when(F.col("both"), "same").when(F.col("landing") & F.col("archive"), "differs")
              .when(F.col("landing"), "landing_only").otherwise("archive_only"))
    return found.where(F.col("landing") | F.col("archive")).select(*DAY_KEYS, status.alias("status"))


def landing_archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw archive holds every landed document."""
    return compare_landing(tables.landed_files(spark, data_dir), tables.responses(spark, data_dir))


_SERIES_SQL = ("CAST(json_extract(j, '$.hourly.temperature_2m') AS DOUBLE[]) AS t, "
               "CAST(json_extract(j, '$.hourly.precipitation') AS DOUBLE[]) AS p")
LANDING_ARCHIVE_CHECK_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + f""",
archive AS (SELECT DISTINCT location_id, obs_date, {_SERIES_SQL} FROM classified WHERE reason IS NULL),
landed AS (SELECT * FROM (
  WITH replies AS (
    SELECT TRY_CAST(regexp_extract(path, '=([0-9]+)/', 1) AS BIGINT) AS location_id,
           TRY_CAST(regexp_extract(path, '-([0-9-]+)[.]json$', 1) AS DATE) AS obs_date, 200 AS status, content AS body
    FROM landed_files WHERE regexp_full_match(path, 'landing/location_id=(0|[1-9][0-9]*)/weather_date-[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[.]json')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) = 1),{CLASSIFY_CTE}
  SELECT location_id, obs_date, {_SERIES_SQL} FROM classified WHERE reason IS NULL AND obs_date IS NOT NULL)),
found AS (SELECT location_id, obs_date, l.t AS lt, l.p AS lp, l.t IS NOT NULL AS landing, a.t IS NOT NULL AS archive,
                 coalesce(l.t = a.t AND l.p = a.p, false) AS same
          FROM landed l FULL JOIN archive a USING (location_id, obs_date))
SELECT location_id, obs_date, CASE WHEN NOT bool_or(archive) THEN 'landing_only' WHEN NOT bool_or(landing) THEN 'archive_only'
       WHEN bool_or(same) THEN 'same' ELSE 'differs' END AS status
FROM found GROUP BY location_id, obs_date"""


# --------------------------------------------------------------------------- neighbour_check

def _haversine(a: str, b: str) -> Column:
    """Kilometres between the sites ``a`` and ``b``, structs of latitude and longitude in degrees."""
    lat = [F.radians(F.col(f"{s}.latitude")) for s in (a, b)]
    step = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    h = F.pow(F.sin((lat[1] - lat[0]) / 2), F.lit(2)) + F.cos(lat[0]) * F.cos(lat[1]) * F.pow(F.sin(step / 2), F.lit(2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def near_sites(sites: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Pairs (site, other) of different or equal sites at most ``radius_km`` apart.

    Sites are placed in space, in cubes as wide as the radius, and meet those
    of the neighbouring cubes. A straight line is never longer than the way
    over the ground, so no pair is missed, at the poles and the date line either.
    """
    lat, lon = F.radians(F.col("site.latitude")), F.radians(F.col("site.longitude"))
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    width = max(radius_km, 1.0) * (1 + 1e-9)
    cube = [F.floor(axis * EARTH_RADIUS_KM / width) for axis in axes]
    placed = sites.select("site", *(c.alias(n) for c, n in zip(cube, "xyz", strict=True)))
    others = placed.withColumnRenamed("site", "other")
    for n in "xyz":
        others = others.withColumn(n, F.explode(F.array(F.col(n) - 1, F.col(n), F.col(n) + 1)))
    return placed.join(others, ["x", "y", "z"]).where(_haversine("site", "other") <= radius_km).select("site", "other")


def compare_neighbours(daily: DataFrame, locations: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Each location-day's mean temperature beside the mean of the locations around it.

    Locations with the same coordinates are one site, whose values are added
    up first; only sites are compared with each other.
    """
    site = F.struct((F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"))
    placed = locations.where(coordinates_ok()).select("location_id", site.alias("site"))
    values = (daily.where(F.col("Avg_temperature").isNotNull()).select(*DAY_KEYS, micros(F.col("Avg_temperature")).alias("value"))
              .join(placed, "location_id"))
    days = values.groupBy("site", "obs_date").agg(F.sum("value").alias("total"), F.count("*").alias("n")).withColumnRenamed("site", "other")
    around = (near_sites(placed.select("site").distinct(), radius_km).join(days, "other")
              .groupBy("site", "obs_date").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    others = (values.join(around, ["site", "obs_date"]).where(F.col("n") > 1)
              .select(*DAY_KEYS, "value", (F.col("total") - F.col("value")).cast(SUM_TYPE).alias("total"), (F.col("n") - 1).alias("n")))
    return others.select(*DAY_KEYS, F.col("n").alias("n_neighbours"), ratio_rounded(F.col("total"), F.col("n")).alias("neighbour_mean"),
                         ratio_rounded((F.col("value") * F.col("n") - F.col("total")).cast(SUM_TYPE), F.col("n")).alias("difference"))


def neighbour_check(spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Each location-day's mean temperature against that of all locations within ``radius_km``, to find faulty readings."""
    locations = tables.locations(spark, data_dir)
    return compare_neighbours(daily_summary(tables.responses(spark, data_dir)), locations, radius_km)


NEIGHBOUR_CHECK_SQL = "WITH " + DAILY_CTE + f""",
l AS (SELECT location_id, radians(latitude) AS a, radians(longitude) AS o FROM locations
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
near AS (SELECT x.location_id, y.location_id AS other FROM l x JOIN l y ON x.location_id <> y.location_id
         WHERE 2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt(pow(sin((y.a - x.a) / 2), 2) + cos(x.a) * cos(y.a) * pow(sin((y.o - x.o) / 2), 2))))
               <= {NEIGHBOUR_KM}),
v AS (SELECT location_id, obs_date, {sql_micros('Avg_temperature')} AS m FROM daily WHERE Avg_temperature IS NOT NULL),
s AS (SELECT v.location_id, v.obs_date, v.m, count(*) AS n, sum(w.m)::BIGINT AS total
      FROM v JOIN near USING (location_id) JOIN v w ON w.location_id = near.other AND w.obs_date = v.obs_date GROUP BY ALL)
SELECT location_id, obs_date, n AS n_neighbours, {rounded('total', 'n')} AS neighbour_mean, {rounded('(m * n - total)', 'n')} AS difference FROM s"""
