"""Learning jobs on the star schema, with Spark ML.

* :func:`late_delivery_classifier` -- will an order arrive after its estimate?
* :func:`review_score_model`       -- what score will an unreviewed order get?
* :func:`daily_gmv_forecast`       -- daily GMV for the next 28 days.

Training rows are one per order (or per day for the forecast), built with
grouped aggregations over the fact.  Sellers and categories have too many
values for one-hot vectors at scale, so they enter as smoothed target means
computed on the training split only (a grouped aggregation joined back).
Models are fitted on earlier purchases and checked on later ones, so the
reported quality is out of time, not out of sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.measures import category, days_late, seconds_between
from marketlake.operators.joins import attach_one_row
from marketlake.session import scratch_dir

SECONDS_PER_DAY = 86400.0


def order_rows(star) -> DataFrame:
    """One row per order of the fact with what both classifiers derive their features from.

    An order has one customer, so its items meet that customer first and are then grouped where they are.
    """
    sellers = star.dim_seller.select("seller_sk", "seller_state")
    customers = star.dim_customer.select("customer_sk", "customer_state")
    zero = F.lit(0).cast("decimal(18,2)")
    per_order = star.fact.join(customers, "customer_sk").groupBy("customer_sk", "order_id").agg(
        F.first("customer_state").alias("customer_state"),
        F.first("order_purchase_ts").alias("purchase_ts"),
        F.first("delivered_customer_ts").alias("delivered_ts"),
        F.first("estimated_delivery_ts").alias("estimated_ts"),
        F.first("review_score").alias("review_score"),
        F.min_by("seller_sk", "order_item_id").alias("seller_sk"),
        F.min_by("product_sk", "order_item_id").alias("product_sk"),
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce("item_price", zero)).cast("double").alias("price"),
        F.sum(F.coalesce("freight_value", zero)).cast("double").alias("freight"))
    return per_order.drop("customer_sk").join(sellers, "seller_sk")


def with_features(orders: DataFrame) -> DataFrame:
    """Add the features that follow from an order's own row.

    Add them after joins, which then move only the few columns behind them.
    """
    promised = seconds_between("purchase_ts", "estimated_ts") / SECONDS_PER_DAY
    return orders.select(
        "*",
        F.coalesce(promised, F.lit(0.0)).alias("promised_days"),
        F.col("estimated_ts").isNull().cast("double").alias("no_estimate"),
        F.month("purchase_ts").cast("double").alias("month"),
        (F.weekday(F.to_date("purchase_ts")) + 1).cast("double").alias("dow"),
        F.hour("purchase_ts").cast("double").alias("hour"),
        F.log1p("freight").alias("log_freight"),
        F.log1p("price").alias("log_price"),
        F.coalesce(F.col("seller_state"), F.lit("unknown")).alias("seller_state_key"),
        F.coalesce(F.col("customer_state"), F.lit("unknown")).alias("customer_state_key"),
        F.coalesce((F.col("customer_state") == F.col("seller_state")).cast("double"),
                   F.lit(0.0)).alias("same_state"))


def _kept(df: DataFrame) -> DataFrame:
    """Rows an iterative fit reads many times, with their lineage cut.

    They are written once as Parquet below the session's checkpoint folder
    (shared storage on a cluster), so every pass of the optimiser reads the
    stored rows instead of replanning the pipeline behind them, and a lost
    executor does not send the fit back to the raw exports.
    """
    folder = scratch_dir(df.sparkSession, "model-rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def time_split(df: DataFrame, ts: str, share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Earlier ``share`` of rows (by a time column's approximate quantile) vs the rest."""
    cut = df.agg(F.percentile_approx(F.col(ts).cast("timestamp").cast("long"), share, 10000)
                 .alias("c"))
    marked = attach_one_row(df, cut).withColumn(
        "__early", F.col(ts).cast("timestamp").cast("long") <= F.col("c")).drop("c")
    return marked.where("__early").drop("__early"), marked.where(~F.col("__early")).drop("__early")


def target_mean(train: DataFrame, key: str, target: str, name: str, weight: float = 20.0):
    """Smoothed mean of ``target`` per ``key`` on training rows, and the global mean.

    Keys seen rarely shrink towards the global mean, unseen keys get it.  The
    weight behind each mean, rows and smoothing, is in ``<name>_weight``.
    """
    overall = train.agg(F.avg(target).alias("__mu"))
    per_key = (train.groupBy(key).agg(F.sum(target).alias("__s"), F.count(F.lit(1)).alias("__n"))
               .transform(lambda d: attach_one_row(d, overall))
               .select(key, ((F.col("__s") + weight * F.col("__mu")) / (F.col("__n") + weight))
                       .alias(name), (F.col("__n") + weight).alias(f"{name}_weight")))
    return per_key, overall


def with_target_mean(df: DataFrame, per_key: DataFrame, overall: DataFrame, key: str,
                     name: str, own: str | None = None) -> DataFrame:
    """Add each row's target mean.  ``own`` names the target column of rows that the means were
    taken from: a row's own target is then left out of its mean, so it can't predict itself."""
    weight, mean = F.col(f"{name}_weight"), F.col(name)
    if own:
        mean = (mean * weight - F.col(own)) / (weight - 1)
    return (attach_one_row(df.join(per_key, key, "left"), overall)
            .withColumn(name, F.coalesce(mean, F.col("__mu"))).drop("__mu", f"{name}_weight"))


NUMERIC = ["promised_days", "no_estimate", "month", "dow", "hour", "items", "log_price",
           "log_freight", "same_state"]


def _state_stages() -> list:
    return [
        StringIndexer(inputCols=["customer_state_key", "seller_state_key"],
                      outputCols=["cs_idx", "ss_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["cs_idx", "ss_idx"], outputCols=["cs_vec", "ss_vec"],
                      handleInvalid="keep"),
    ]


@dataclass
class FittedModel:
    """A fitted pipeline with its out-of-time quality and scored rows."""

    model: PipelineModel
    metric_name: str
    metric: float
    baseline: float
    scored: DataFrame


def late_delivery_classifier(star) -> FittedModel:
    """Fit on delivered orders bought earlier, check on later ones, score open orders.

    Open orders are those in the fact with an estimate but no delivery yet.
    Output rows: order_id, probability_late, predicted_late.
    """
    orders = _kept(order_rows(star).drop("product_sk", "review_score"))
    delivered = (orders.where(F.col("delivered_ts").isNotNull() & F.col("estimated_ts").isNotNull())
                 .withColumn("label", (days_late("delivered_ts", "estimated_ts") > 0)
                             .cast("double")))
    train, test = time_split(delivered, "purchase_ts")
    per_seller, overall = target_mean(train, "seller_sk", "label", "seller_late_rate")
    positives = train.agg(F.avg("label").alias("p"))

    def prepared(df: DataFrame, own: str | None = None) -> DataFrame:
        return with_features(with_target_mean(df, per_seller, overall, "seller_sk", "seller_late_rate", own))

    train = attach_one_row(prepared(train, "label"), positives).withColumn(
        "weight", F.when(F.col("label") == 1.0, 0.5 / F.col("p"))
        .otherwise(0.5 / (1 - F.col("p")))).drop("p")
    used = [*NUMERIC, "seller_late_rate", "customer_state_key", "seller_state_key", "label"]
    train, test = _kept(train.select(*used, "weight")), _kept(prepared(test).select(*used))
    assembler = VectorAssembler(inputCols=NUMERIC + ["seller_late_rate", "cs_vec", "ss_vec"],
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=50, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=_state_stages() + [assembler, lr]).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC") \
        .evaluate(model.transform(test))
    open_orders = orders.where(F.col("delivered_ts").isNull() & F.col("estimated_ts").isNotNull())
    scored = model.transform(prepared(open_orders)).select(
        "order_id", _probability_of_one(F.col("probability")).alias("probability_late"),
        (F.col("prediction") == 1.0).alias("predicted_late"))
    return FittedModel(model=model, metric_name="auc", metric=auc, baseline=0.5, scored=scored)


def _probability_of_one(probability):
    from pyspark.ml.functions import vector_to_array
    return F.element_at(vector_to_array(probability), 2)


def review_score_model(star) -> FittedModel:
    """Predict an order's review score from delay, freight, price, category and seller.

    Fitted on reviewed orders bought earlier, checked (RMSE) on later ones
    against always predicting the training mean, then applied to orders
    without a review.  Output rows: order_id, predicted_score (1 to 5).
    """
    products = star.dim_product.select("product_sk", category().alias("category"))
    orders = _kept(order_rows(star).join(products, "product_sk").drop("product_sk")).withColumn(
        "delay_days", F.coalesce(days_late("delivered_ts", "estimated_ts").cast("double"),
                                 F.lit(0.0))).withColumn(
        "undelivered", F.col("delivered_ts").isNull().cast("double"))
    reviewed = orders.where(F.col("review_score").isNotNull()).withColumn(
        "label", F.col("review_score").cast("double"))
    train, test = time_split(reviewed, "purchase_ts")
    seller_mean, overall = target_mean(train, "seller_sk", "label", "seller_score")
    category_mean, _ = target_mean(train, "category", "label", "category_score")

    def prepared(df: DataFrame, own: str | None = None) -> DataFrame:
        df = with_target_mean(df, seller_mean, overall, "seller_sk", "seller_score", own)
        return with_features(with_target_mean(df, category_mean, overall, "category", "category_score", own))

    train, test = prepared(train, "label"), prepared(test)
    late = F.greatest(F.col("delay_days"), F.lit(0.0))
    extra = {"late_days": late, "late_flag": (late > 0).cast("double")}
    for name, col in extra.items():
        train, test = train.withColumn(name, col), test.withColumn(name, col)
    features = ["delay_days", "late_days", "late_flag", "undelivered", "log_price", "log_freight",
                "items", "seller_score", "category_score", "promised_days"]
    train, test = (_kept(df.select(*features, "label")) for df in (train, test))
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    rmse = evaluator.evaluate(model.transform(test))
    mean = train.agg(F.avg("label").alias("m"))
    baseline = evaluator.evaluate(attach_one_row(test, mean)
                                  .withColumn("prediction", F.col("m")))
    todo = prepared(orders.where(F.col("review_score").isNull()))
    for name, col in extra.items():
        todo = todo.withColumn(name, col)
    scored = model.transform(todo).select(
        "order_id", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction")))
        .alias("predicted_score"))
    return FittedModel(model=model, metric_name="rmse", metric=rmse, baseline=baseline,
                       scored=scored)


YEARLY_HARMONICS = 4


def _calendar_features(day: F.Column, origin: F.Column) -> list[F.Column]:
    t = F.datediff(day, origin).cast("double")
    doy = F.dayofyear(day).cast("double")
    cols = [t.alias("t")]
    dow = F.weekday(day)
    cols += [(dow == d).cast("double").alias(f"dow_{d}") for d in range(6)]
    for k in range(1, YEARLY_HARMONICS + 1):
        angle = 2 * 3.141592653589793 * k * doy / 365.25
        cols += [F.sin(angle).alias(f"ysin_{k}"), F.cos(angle).alias(f"ycos_{k}")]
    return cols


def _feature_names() -> list[str]:
    names = ["t"] + [f"dow_{d}" for d in range(6)]
    for k in range(1, YEARLY_HARMONICS + 1):
        names += [f"ysin_{k}", f"ycos_{k}"]
    return names


def daily_series(star) -> DataFrame:
    """GMV per purchase day (days without sales are 0 between the first and last sale)."""
    daily = star.fact.groupBy(F.to_date("order_purchase_ts").alias("day")).agg(
        F.sum(F.coalesce("item_price", F.lit(0)) + F.coalesce("freight_value", F.lit(0)))
        .cast("double").alias("gmv"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(daily, "day", "left").select("day", F.coalesce("gmv", F.lit(0.0)).alias("gmv"))


def daily_gmv_forecast(star, horizon: int = 28) -> FittedModel:
    """Forecast daily GMV for ``horizon`` days after the last sale.

    A linear model on trend, weekday indicators and yearly Fourier terms.
    Quality is the mean absolute error on the last ``horizon`` observed days
    of a fit that did not see them, against repeating the same weekday of the
    week before.  Output rows: day, gmv_forecast.
    """
    series = _kept(daily_series(star))
    bounds = series.agg(F.min("day").alias("origin"), F.max("day").alias("last"))
    featured = attach_one_row(series, bounds).select(
        "day", "gmv", "last", *_calendar_features(F.col("day"), F.col("origin")))
    assembler = VectorAssembler(inputCols=_feature_names(), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="gmv", regParam=0.1,
                          elasticNetParam=0.0)
    held_out = F.col("day") > F.date_sub(F.col("last"), horizon)
    check = Pipeline(stages=[assembler, lr]).fit(featured.where(~held_out))
    evaluator = RegressionEvaluator(labelCol="gmv", predictionCol="prediction", metricName="mae")
    mae = evaluator.evaluate(check.transform(featured.where(held_out)))
    naive = (featured.select("day", "gmv").withColumn(
        "prediction", F.lag("gmv", 7).over(Window.orderBy("day")))
        .where(F.col("prediction").isNotNull()))
    naive_mae = evaluator.evaluate(naive.join(featured.where(held_out).select("day"), "day"))
    model = Pipeline(stages=[assembler, lr]).fit(featured)
    future = bounds.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("day"),
        "origin")
    future = future.select("day", *_calendar_features(F.col("day"), F.col("origin")))
    scored = model.transform(future).select(
        "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("gmv_forecast"))
    return FittedModel(model=model, metric_name="mae", metric=mae, baseline=naive_mae,
                       scored=scored)
