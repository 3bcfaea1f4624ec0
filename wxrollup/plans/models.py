"""Learned views of the weather: climate types, next-day forecasts and
unusual readings. Training and scoring run on Spark ML, over features built
with DataFrame operations from the daily summaries and hourly readings.
"""

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrollup.functions.numeric import from_micros, micros
from wxrollup.operators.documents import chosen_documents, daily_summary
from wxrollup.operators.readings import readings_with_time
from wxrollup.sources import scratch, tables

N_CLUSTERS = 4
N_INITS = 5
SEED = 7
TEST_FRACTION = 0.2
MIN_PATTERN_READINGS = 5


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary(tables.responses(spark, data_dir), tables.locations(spark, data_dir))


def _seasonal(d: Column) -> list[Column]:
    angle = F.dayofyear(d) * F.lit(2 * math.pi / 365.25)
    return [F.sin(angle).alias("season_sin"), F.cos(angle).alias("season_cos")]


def _time_split(df: DataFrame, date: str = "obs_date") -> tuple[DataFrame, DataFrame, Column]:
    """Train on the earlier days and test on the last ``TEST_FRACTION`` of the calendar.

    The cut is a single approximate quantile of the day numbers (one
    number comes back to the driver).
    """
    cuts = df.select(F.unix_date(date).cast("double").alias("d")).approxQuantile("d", [1 - TEST_FRACTION], 0.001)
    if not cuts:
        return df.limit(0), df.limit(0), F.lit(False)
    is_test = F.unix_date(date) > F.lit(cuts[0])
    return df.where(~is_test), df.where(is_test), is_test


def _fit_or_none(pipeline: Pipeline, train: DataFrame):
    """The fitted pipeline, or None when there is nothing (or one class only) to learn from."""
    if train.isEmpty():
        return None
    return pipeline.fit(train)


def _scored(model, test: DataFrame, extra: dict) -> DataFrame:
    if model is not None:
        return model.transform(test)
    return test.select("*", *[F.lit(None).cast(t).alias(c) for c, t in extra.items()])


# --------------------------------------------------------------------------- climate_clusters

def climate_profiles(daily: DataFrame) -> DataFrame:
    """Per location: 12 monthly mean temperatures and 12 monthly precipitation totals.

    Months without data take the location's mean over its months, so every
    location with at least one day has a full profile.
    """
    m = daily.withColumn("m", F.month("obs_date"))
    months = list(range(1, 13))
    temp = m.groupBy("location_id").pivot("m", months).agg(F.avg("Avg_temperature"))
    rain = m.groupBy("location_id").pivot("m", months).agg(
        F.when(F.count("Total_precipitation") > 0, from_micros(F.sum(micros(F.col("Total_precipitation"))))))
    t_cols = [F.col(f"t.`{i}`") for i in months]
    p_cols = [F.col(f"p.`{i}`") for i in months]
    joined = temp.alias("t").join(rain.alias("p"), "location_id")
    t_mean = F.try_divide(sum(F.coalesce(c, F.lit(0.0)) for c in t_cols), sum(c.isNotNull().cast("int") for c in t_cols))
    p_mean = F.try_divide(sum(F.coalesce(c, F.lit(0.0)) for c in p_cols), sum(c.isNotNull().cast("int") for c in p_cols))
    return joined.select(
        "location_id",
        *[F.coalesce(c, t_mean, F.lit(0.0)).alias(f"t{i:02d}") for i, c in zip(months, t_cols)],
        *[F.coalesce(c, p_mean, F.lit(0.0)).alias(f"p{i:02d}") for i, c in zip(months, p_cols)])


def cluster_climates(profiles: DataFrame, k: int = N_CLUSTERS, seed: int = SEED) -> DataFrame:
    """k-means (Spark ML, iterative and distributed) on the standardised profiles.

    Precipitation totals are heavy-tailed, so they enter as ``log1p`` of the
    monthly total; every feature is then scaled to unit variance. k-means
    is started from ``N_INITS`` seeds and the fit with the lowest cost is
    kept. Returns the profiles with a ``cluster`` column.
    """
    temps = [c for c in profiles.columns if c.startswith("t")]
    rains = [c for c in profiles.columns if c.startswith("p")]
    logged = profiles.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in rains])
    prep = Pipeline(stages=[
        VectorAssembler(inputCols=temps + [f"log_{c}" for c in rains], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ]).fit(logged)
    features = prep.transform(logged)
    fits = [KMeans(k=k, seed=seed + i, featuresCol="features", predictionCol="cluster", maxIter=50).fit(features)
            for i in range(N_INITS)]
    best = min(fits, key=lambda m: m.summary.trainingCost)
    return best.transform(features).select(*profiles.columns, "cluster")


def climate_clusters(spark: SparkSession, data_dir: str, k: int = N_CLUSTERS) -> DataFrame:
    """Each location's climate type, from its monthly temperature and precipitation profile.

    Columns: location_id, city, cluster, annual_mean_temperature,
    annual_precipitation (of the profile that was clustered). The profiles
    (one row per location) are checkpointed once, since every k-means start
    and the scaler read them.
    """
    profiles = scratch.materialize(climate_profiles(_daily(spark, data_dir)))
    scored = cluster_climates(profiles, k)
    t_avg = sum(F.col(f"t{i:02d}") for i in range(1, 13)) / 12
    p_sum = sum(F.col(f"p{i:02d}") for i in range(1, 13))
    city = tables.locations(spark, data_dir).select("location_id", "city")
    return scored.select("location_id", F.col("cluster").cast("int").alias("cluster"),
                         F.round(t_avg, 2).alias("annual_mean_temperature"),
                         F.round(p_sum, 2).alias("annual_precipitation")).join(city, "location_id", "left") \
        .select("location_id", "city", "cluster", "annual_mean_temperature", "annual_precipitation")


# --------------------------------------------------------------------------- next-day features

def next_day_features(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location-day: today's summary, the previous two days, season, latitude,
    and the next calendar day's values as labels (null when that day is missing)."""
    w = Window.partitionBy("location_id").orderBy("obs_date")
    d = daily.select("location_id", "obs_date", "Max_temperature", "Min_temperature", "Avg_temperature",
                     "Total_precipitation")

    def lag_value(c: str, n: int) -> Column:
        same = F.lag("obs_date", n).over(w) == F.date_sub("obs_date", n)
        return F.when(same, F.lag(c, n).over(w))

    nxt = F.lead("obs_date").over(w) == F.date_add("obs_date", 1)
    f = d.select(
        "*",
        lag_value("Avg_temperature", 1).alias("avg_lag1"),
        lag_value("Avg_temperature", 2).alias("avg_lag2"),
        lag_value("Total_precipitation", 1).alias("rain_lag1"),
        *_seasonal(F.col("obs_date")),
        F.when(nxt, F.lead("Avg_temperature").over(w)).alias("next_avg_temperature"),
        F.when(nxt, F.lead("Total_precipitation").over(w)).alias("next_total_precipitation"))
    lat = locations.select("location_id", F.coalesce(F.col("latitude"), F.lit(0.0)).alias("latitude"))
    return f.join(lat, "location_id", "left").fillna(0.0, subset=["latitude"])


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0)


# --------------------------------------------------------------------------- next_day_temperature_forecast

FORECAST_FEATURES = ["Avg_temperature", "Max_temperature", "Min_temperature", "avg_lag1", "avg_lag2",
                     "season_sin", "season_cos", "latitude"]


def next_day_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of the next day's mean temperature, trained on the earlier
    part of the calendar and scored on the held-out later part.

    Columns: location_id, obs_date (the day the forecast is made),
    predicted_avg_temperature, actual_avg_temperature, persistence_error
    (error of "tomorrow = today") and model_error.
    """
    feats = next_day_features(_daily(spark, data_dir), tables.locations(spark, data_dir))
    rows = scratch.materialize(_complete(feats, FORECAST_FEATURES + ["next_avg_temperature"]))
    train, test, _ = _time_split(rows)
    model = _fit_or_none(Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="next_avg_temperature",
                         predictionCol="prediction", regParam=0.01),
    ]), train)
    p = _scored(model, test, {"prediction": "double"})
    return p.select("location_id", "obs_date",
                    F.round("prediction", 2).alias("predicted_avg_temperature"),
                    F.col("next_avg_temperature").alias("actual_avg_temperature"),
                    F.round(F.abs(F.col("Avg_temperature") - F.col("next_avg_temperature")), 2).alias("persistence_error"),
                    F.round(F.abs(F.col("prediction") - F.col("next_avg_temperature")), 2).alias("model_error"))


# --------------------------------------------------------------------------- rain_day_classifier

RAIN_FEATURES = ["Total_precipitation", "rain_lag1", "Avg_temperature", "temp_range",
                 "season_sin", "season_cos", "latitude"]


def rain_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of whether tomorrow is wet (next day's precipitation total > 0),
    trained on the earlier part of the calendar and scored on the later part.

    Columns: location_id, obs_date, wet_probability, predicted_wet, actual_wet.
    """
    feats = next_day_features(_daily(spark, data_dir), tables.locations(spark, data_dir))
    feats = feats.withColumn("temp_range", F.col("Max_temperature") - F.col("Min_temperature")) \
                 .withColumn("label", (F.col("next_total_precipitation") > 0).cast("double"))
    rows = scratch.materialize(_complete(feats, RAIN_FEATURES + ["label"]))
    train, test, _ = _time_split(rows)
    model = _fit_or_none(Pipeline(stages=[
        VectorAssembler(inputCols=RAIN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]), train)
    p = _scored(model, test, {"p_wet": "double", "prediction": "double"})
    if model is not None:
        p = p.withColumn("p_wet", vector_to_array("probability")[1])
    return p.select("location_id", "obs_date",
                    F.round("p_wet", 4).alias("wet_probability"),
                    (F.col("prediction") == 1.0).alias("predicted_wet"),
                    (F.col("label") == 1.0).alias("actual_wet"))


# --------------------------------------------------------------------------- reading_anomaly_detection

def reading_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores hourly readings against the location's learned pattern for that
    month and local hour: z = (reading - pattern mean) / pattern std-dev, both
    taken over the other readings of the pattern, so that an absurd value
    cannot hide itself.

    The pattern statistics are window aggregates over (location, month,
    local hour): one document per location-day means such a group holds at
    most a month of readings for one hour, whatever the fetch volume, and
    the readings are scored in the same pass. Readings
    without a usable local time, or whose pattern has fewer than
    ``MIN_PATTERN_READINGS`` readings or no spread, get no score.
    Columns: location_id, obs_date, pos, temperature_2m, expected, z_score.
    """
    r = readings_with_time(chosen_documents(tables.responses(spark, data_dir), with_time=True))
    r = r.where(F.col("reading_time").isNotNull() & F.col("temperature_2m").isNotNull()).select(
        "location_id", "obs_date", "pos", "temperature_2m",
        F.month("reading_time").alias("month"), F.hour("reading_time").alias("hour"))
    return pattern_scores(r)


def pattern_scores(readings: DataFrame) -> DataFrame:
    """Scores readings (location_id, obs_date, pos, temperature_2m, month, hour) against the others of their pattern."""
    order = Window.partitionBy("location_id", "month", "hour").orderBy("obs_date", "pos")
    sides = (order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing))
    x = F.col("temperature_2m")

    def others(value: Column) -> Column:
        return sum(F.coalesce(F.sum(value).over(side), F.lit(0.0)) for side in sides)

    sums = readings.select("*", others(F.lit(1.0)).alias("n"), others(x).alias("s"), others(x * x).alias("q"))
    mean = F.try_divide(F.col("s"), F.col("n"))
    spread = F.sqrt(F.greatest(F.try_divide(F.col("q") - F.col("s") * mean, F.col("n") - 1), F.lit(0.0)))
    j = sums.withColumns({"mean": mean, "sd": spread})
    scored = F.when((F.col("n") >= MIN_PATTERN_READINGS - 1) & (F.col("sd") > 1e-6), F.try_divide(x - F.col("mean"), F.col("sd")))
    return j.select("location_id", "obs_date", "pos", "temperature_2m",
                    F.round("mean", 2).alias("expected"), F.round(scored, 3).alias("z_score"))
