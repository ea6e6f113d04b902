"""Learned views of the events: tone regression, place clusters and volume forecasts.

Training runs on Spark ML, whose estimators aggregate gradients and statistics across
partitions; only model parameters (a few hundred numbers) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import scratch_dir
from eventide.plans.events import count_rows, flat_event_table, present


def tone_training_rows(flat: DataFrame) -> DataFrame:
    """Rows usable for tone regression, split by event year into train (<= 2005) and
    test (>= 2006)."""
    usable = flat.filter(F.col("Year").isNotNull() & F.col("QuadClass").isNotNull()
                         & F.col("AvgTone").between(-100, 100)
                         & F.col("GoldsteinScale").between(-10, 10))
    return usable.select(
        F.when(F.col("Year") <= 2005, "train").when(F.col("Year") >= 2006, "test")
        .alias("split"),
        F.coalesce(F.col("EventRootCode"), F.lit("")).alias("root"),
        F.col("QuadClass").cast("string").alias("quad"),
        F.col("GoldsteinScale").alias("goldstein"),
        F.log1p(F.greatest(F.coalesce(F.col("NumMentions"), F.lit(0)), F.lit(0))
                .cast("double")).alias("log_mentions"),
        F.col("AvgTone").alias("tone")).filter(F.col("split").isNotNull())


def tone_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an event's average tone from its root code, quad class, Goldstein score and
    mentions; report held-out RMSE of the model against predicting the training mean."""
    rows = tone_training_rows(flat_event_table(spark, data_dir)).cache()
    try:
        train = rows.filter(F.col("split") == "train")
        test = rows.filter(F.col("split") == "test")
        pipeline = Pipeline(stages=[
            StringIndexer(inputCols=["root", "quad"], outputCols=["root_i", "quad_i"],
                          handleInvalid="keep"),
            OneHotEncoder(inputCols=["root_i", "quad_i"], outputCols=["root_v", "quad_v"],
                          handleInvalid="keep"),
            VectorAssembler(inputCols=["root_v", "quad_v", "goldstein", "log_mentions"],
                            outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="tone", regParam=0.01,
                             elasticNetParam=0.0),
        ])
        model = pipeline.fit(train)
        mean_tone = train.agg(F.avg("tone")).scalar()
        scored = model.transform(test).select("tone", "prediction")
        result = scored.agg(
            F.sqrt(F.avg(F.pow(F.col("tone") - mean_tone, 2))).alias("rmse_baseline"),
            F.sqrt(F.avg(F.pow(F.col("tone") - F.col("prediction"), 2))).alias("rmse_model"))
        counts = rows.groupBy().agg(
            F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
            F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
        metrics = result.first()
        totals = counts.first()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(totals["train_rows"], totals["test_rows"], metrics["rmse_baseline"],
          metrics["rmse_model"])],
        "train_rows bigint, test_rows bigint, rmse_baseline double, rmse_model double")


def event_location_clusters(spark: SparkSession, data_dir: str, k: int = 12,
                            seed: int = 1979) -> DataFrame:
    """Cluster action places by latitude and longitude into ``k`` regional hot spots with
    k-means (k-means|| initialization) and label every placed event with its cluster.

    Returns one row per event with a valid action place: event id, place, cluster id, the
    cluster's center and its number of events. The places are stored once for the training
    passes and the labelling; centers and sizes (k rows) are broadcast.
    """
    path = scratch_dir(spark, "event-places")
    (flat_event_table(spark, data_dir)
     .filter(F.col("ActionGeo_Lat").between(-90, 90) & F.col("ActionGeo_Long").between(-180, 180))
     .select("EventId", "ActionGeo_FullName", "ActionGeo_CountryCode", "ActionGeo_Lat",
             "ActionGeo_Long").write.parquet(path))
    points = VectorAssembler(inputCols=["ActionGeo_Lat", "ActionGeo_Long"],
                             outputCol="features").transform(spark.read.parquet(path))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    centers = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), int(n)) for i, (c, n) in
         enumerate(zip(model.clusterCenters(), model.summary.clusterSizes))],
        "cluster int, center_lat double, center_long double, cluster_events bigint")
    return (model.transform(points).join(F.broadcast(centers), "cluster")
            .select("EventId", "ActionGeo_FullName", "ActionGeo_CountryCode", "ActionGeo_Lat",
                    "ActionGeo_Long", "cluster", "center_lat", "center_long", "cluster_events"))


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's event count per action country from a linear trend over its whole
    history, from its first month to the last month of the archive; months without events
    count as 0.

    The next month is the same for all countries. Months have six digits. An event dated after the
    month in which it was added is misdated and left out; one without that month counts. Events
    are reduced to one row per country and month first,
    and the months without events enter the trend through its sums, not as rows.
    """
    month = F.col("MonthYear") % 100
    added = F.substring("DATEADDED", 1, 6).try_cast("bigint")
    monthly = (flat_event_table(spark, data_dir)
               .filter(present("ActionGeo_CountryCode") & month.between(1, 12)
                       & F.col("MonthYear").between(100_001, 999_912)
                       & F.coalesce(F.col("MonthYear") <= added, F.lit(True)))
               .groupBy("ActionGeo_CountryCode", "MonthYear").agg(count_rows().alias("events"))
               .withColumn("m", F.floor(F.col("MonthYear") / 100) * 12 + month - 1))
    sums = monthly.groupBy("ActionGeo_CountryCode").agg(
        F.min("m").alias("first_m"), F.max("m").alias("own_last"),
        F.max_by("events", "m").alias("own_events"), F.sum("events").alias("y"),
        F.sum(F.col("events") * F.col("m")).alias("my"))
    last = Window.partitionBy()
    n = F.col("n").cast("double")
    xy = F.col("my") - F.col("first_m") * F.col("y")
    sum_x, sum_xx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = F.when(F.col("n") > 1, (n * xy - sum_x * F.col("y"))
                   / (n * sum_xx - sum_x * sum_x)).otherwise(0.0)
    fit = (sums.withColumn("last_m", F.max("own_last").over(last))
           .withColumn("n", F.col("last_m") - F.col("first_m") + 1)
           .withColumn("slope", slope))
    trend = (F.col("y") - F.col("slope") * sum_x) / n + F.col("slope") * n

    def year_month(m):
        return (F.floor(m / 12) * 100 + m % 12 + 1).cast("bigint")

    return fit.select(
        "ActionGeo_CountryCode", year_month(F.col("last_m")).alias("last_month"),
        year_month(F.col("last_m") + 1).alias("next_month"),
        F.col("n").cast("int").alias("history_months"),
        F.when(F.col("own_last") == F.col("last_m"), F.col("own_events")).otherwise(0)
        .alias("last_events"), F.greatest(trend, F.lit(0.0)).alias("forecast_events"))
