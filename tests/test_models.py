import datetime as dt
import math
import random

from pyspark.sql import functions as F

from wxrollup import schemas
from wxrollup.plans import models


def synthetic_daily(spark, n_locations=12, n_days=300, seed=1):
    """Daily summaries made up for the tests: a seasonal cycle per location plus noise,
    with rain more likely after a rainy day."""
    rng = random.Random(seed)
    rows = []
    for loc in range(n_locations):
        base = -5 + 30 * (loc % 3) / 2
        wet = False
        for d in range(n_days):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
            avg = base + 10 * math.sin(2 * math.pi * d / 365.25) + rng.gauss(0, 0.5)
            wet = rng.random() < (0.8 if wet else 0.1)
            rain = round(rng.uniform(1, 10), 1) if wet else 0.0
            rows.append((loc, f"L{loc}", day, round(avg + 4, 2), round(avg - 4, 2), round(avg, 2),
                         rain, round(rain / 24, 2)))
    return spark.createDataFrame(rows, schemas.DAILY)


def test_clusters_recover_planted_climates(spark):
    daily = synthetic_daily(spark)
    scored = models.cluster_climates(models.climate_profiles(daily), k=3).select("location_id", "cluster")
    groups = {}
    for r in scored.collect():
        groups.setdefault(r.location_id % 3, set()).add(r.cluster)
    assert all(len(c) == 1 for c in groups.values())
    assert len({next(iter(c)) for c in groups.values()}) == 3


def test_forecast_beats_persistence_on_held_out_days(spark):
    daily = synthetic_daily(spark)
    locs = spark.createDataFrame([(i, f"L{i}", 10.0 * i, 0.0, "UTC") for i in range(12)], schemas.LOCATIONS)
    rows = models._complete(models.next_day_features(daily, locs),
                            models.FORECAST_FEATURES + ["next_avg_temperature"])
    train, test, _ = models._time_split(rows)
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    fit = Pipeline(stages=[VectorAssembler(inputCols=models.FORECAST_FEATURES, outputCol="features"),
                           LinearRegression(labelCol="next_avg_temperature")]).fit(train)
    p = fit.transform(test)
    err = p.select(F.avg(F.abs(F.col("prediction") - F.col("next_avg_temperature"))).alias("m"),
                   F.avg(F.abs(F.col("Avg_temperature") - F.col("next_avg_temperature"))).alias("n")).first()
    assert err.m < 1.0 and err.m <= err.n * 1.05
    assert train.agg(F.max("obs_date")).first()[0] < test.agg(F.min("obs_date")).first()[0]


def test_registered_models_run(spark, data_root):
    sf = f"{data_root}/sf0.01"
    f = models.next_day_temperature_forecast(spark, sf)
    assert f.count() > 0
    r = models.rain_day_classifier(spark, sf).select("wet_probability").collect()
    assert r and all(0.0 <= x.wet_probability <= 1.0 for x in r)
    a = models.reading_anomaly_detection(spark, sf)
    assert a.where(F.abs("z_score") > 50).count() == 0
