"""Predictive jobs: post likes, follower forecasts and engagement anomalies.

Features are computed with DataFrame operations (as-of lookups, grouped
aggregates); models are Spark ML estimators, trained and applied on the
cluster.  Nothing is collected to the driver except model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.functions.posts import distinct_tags
from lumenpost.operators.asof import asof_latest
from lumenpost.plans.landed import decoded
from lumenpost.plans.trends import latest_post_rows
from lumenpost.session import new_work_dir

# Quantile summaries accurate to 1/10000 of the rank.
ACCURACY = 10000


def follower_captures(spark: SparkSession, root: str) -> DataFrame:
    """One capture per (account, capture time) with a non-negative follower count."""
    accounts = decoded(spark, root, "user_account").where(
        F.col("audit_ts").isNotNull() & F.col("user_id").isNotNull() & (F.col("followers_count") >= 0))
    return accounts.groupBy("user_id", "audit_ts").agg(F.max("followers_count").alias("followers_count"))


def post_features(spark: SparkSession, root: str) -> DataFrame:
    """Latest observation of each post with what was known when it was uploaded."""
    posts = (
        latest_post_rows(spark, root, ["user_id", "video", "like_count", "upload_ts", "hashtag", "tagged_users",
                                       "audit_ts"])
        .where(F.col("like_count").isNotNull() & (F.col("like_count") >= 0) & F.col("upload_ts").isNotNull())
        .withColumn("uploaded_at", F.timestamp_seconds("upload_ts"))
        .withColumn("age_days", F.greatest(F.unix_timestamp("audit_ts") - F.col("upload_ts"), F.lit(0)) / 86_400)
        .drop("audit_ts")
    )
    with_followers = asof_latest(posts, follower_captures(spark, root), "user_id", "uploaded_at", "audit_ts",
                                 ["followers_count"])
    return with_followers.select(
        "post_unique_code", "user_id", "uploaded_at", "age_days", "like_count",
        F.log1p("like_count").alias("label"),
        F.coalesce(F.log1p("followers_count"), F.lit(0.0)).alias("log_followers"),
        F.col("followers_count").isNull().cast("double").alias("no_followers"),
        F.coalesce(F.col("video").cast("double"), F.lit(0.0)).alias("video"),
        F.hour("uploaded_at").cast("double").alias("hour"),
        F.dayofweek("uploaded_at").cast("double").alias("weekday"),
        F.coalesce(F.size(distinct_tags("hashtag")), F.lit(0)).cast("double").alias("tags"),
        F.coalesce(F.size("tagged_users"), F.lit(0)).cast("double").alias("tagged"),
    )


#: Days in which a post's likes close in on their final count, from fast to slow audiences.
SETTLING_DAYS = (0.1, 0.3, 1.0, 3.0, 10.0)


def _least_squares(train: DataFrame, inputs: list[str], label: str, intercept: bool = True) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label, predictionCol=f"{label}_fitted", regParam=0.001,
                         elasticNetParam=0.0, fitIntercept=intercept),
    ]).fit(train)


def predict_post_likes(spark: SparkSession, root: str, cut: str = "2024-06-01") -> DataFrame:
    """Like counts of the posts uploaded on or after ``cut``, at the age they were last seen and once settled.

    Trained on posts uploaded before ``cut``.  Log-likes are an owner's level less
    what is still to come at the post's age.  The growth curve, a sum of decays
    over ``SETTLING_DAYS``, is fitted on the differences between posts of one
    owner, so that it doesn't depend on who posts; then each owner's level is the
    median of its posts without the curve.  Owners without earlier posts get
    their level from followers at upload, media type and tag counts.
    """
    curve = [f"left{i}" for i in range(len(SETTLING_DAYS))]
    features = post_features(spark, root).withColumns(
        {name: F.exp(-F.col("age_days") / days) for name, days in zip(curve, SETTLING_DAYS, strict=True)})
    before = F.col("uploaded_at") < F.to_timestamp(F.lit(cut))
    train = features.where(before)
    means = train.groupBy("user_id").agg(*[F.avg(c).alias(f"mean_{c}") for c in ["label", *curve]])
    apart = train.join(means, "user_id").select(*[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in ["label", *curve]])
    weights = _least_squares(apart, curve, "label", intercept=False).stages[-1].coefficients.toArray().tolist()
    growth = sum((F.col(c) * w for c, w in zip(curve, weights, strict=True)), F.lit(0.0))

    levels = train.withColumn("level", F.col("label") - growth)
    per_owner = levels.groupBy("user_id").agg(F.percentile_approx("level", 0.5, ACCURACY).alias("owner_level"))
    newcomers = _least_squares(levels, ["log_followers", "no_followers", "video", "tags", "tagged"], "level")
    scored = newcomers.transform(features.where(~before)).join(per_owner, "user_id", "left").withColumn(
        "level", F.coalesce("owner_level", "level_fitted"))
    now, settled = (F.greatest(F.expm1(c), F.lit(0.0)) for c in (F.col("level") + growth, F.col("level")))
    return scored.select("post_unique_code", now.alias("predicted_likes"), F.greatest(now, settled).alias("settled_likes"))


def forecast_followers(spark: SparkSession, root: str, cut: str = "2024-06-01",
                       half_life_days: float = 60.0) -> DataFrame:
    """Forecast each account's followers at its last capture on or after ``cut``.

    The trend is a least-squares line through all of the account's captures
    before ``cut`` (days against followers), continued from the last of them to
    the target time.  A capture's weight halves with every ``half_life_days``
    of age.  Accounts need at least three such captures.
    """
    return follower_forecasts(follower_captures(spark, root), cut, half_life_days)


def follower_forecasts(captures: DataFrame, cut: str, half_life_days: float) -> DataFrame:
    """The forecasts of :func:`forecast_followers` from rows of :func:`follower_captures`."""
    cut_ts = F.to_timestamp(F.lit(cut))
    target = captures.where(F.col("audit_ts") >= cut_ts).groupBy("user_id").agg(F.max("audit_ts").alias("target_ts"))

    def days(time: str) -> Column:
        return (F.unix_micros(time) - F.unix_micros(cut_ts)) / F.lit(86400e6)

    t, y, w = F.col("t"), F.col("y"), F.col("w")
    fit = (
        captures.where(F.col("audit_ts") < cut_ts)
        .select("user_id", days("audit_ts").alias("t"), F.col("followers_count").cast("double").alias("y"))
        .withColumn("w", F.pow(F.lit(2.0), t / F.lit(half_life_days)))
        .groupBy("user_id").agg(
            F.count(F.lit(1)).alias("history"), F.max(F.struct("t", "y")).alias("latest"), F.sum("w").alias("weight"),
            *[F.sum(w * value).alias(name) for name, value in (("wt", t), ("wy", y), ("wtt", t * t), ("wty", t * y))])
        .where("history >= 3")
    )
    mean_t, mean_y = F.col("wt") / F.col("weight"), F.col("wy") / F.col("weight")
    square = F.col("wtt") / F.col("weight")
    var, cov = square - mean_t * mean_t, F.col("wty") / F.col("weight") - mean_t * mean_y
    # A spread within rounding error of the sums has no trend.
    slope = F.when(var > F.lit(1e-9) * square, cov / var).otherwise(F.lit(0.0))
    ahead = days("target_ts") - F.col("latest.t")
    return fit.join(target, "user_id").select(
        "user_id", "target_ts", F.greatest(F.col("latest.y") + slope * ahead, F.lit(0.0)).alias("forecast"))


# Candidate time scales, in days, of the curve by which a post's likes settle.
SETTLING_DAYS = [0.25 * 2 ** k for k in range(10)]


def like_growth(posts: DataFrame) -> DataFrame:
    """Each post's log gain in likes between its first and last capture, with its ages in days at both.

    Posts captured once, or without an upload time, have no growth to judge
    and are left out.
    """
    seen = posts.where(F.col("audit_ts").isNotNull() & (F.col("like_count") >= 0) & F.col("upload_ts").isNotNull())
    ends = seen.groupBy("post_unique_code").agg(
        F.min(F.struct("audit_ts", "like_count")).alias("first"),
        F.max(F.struct("audit_ts", "like_count", "user_id")).alias("last"),
        F.min("upload_ts").alias("uploaded"),
    ).where(F.col("last.audit_ts") > F.col("first.audit_ts"))

    def age(capture: str) -> Column:
        # An hour at least: clocks differ, and the curve starts from zero likes.
        days = (F.unix_micros(capture) / F.lit(1e6) - F.col("uploaded")) / F.lit(86400.0)
        return F.greatest(days, F.lit(1 / 24))

    return ends.select(
        "post_unique_code", F.col("last.user_id").alias("user_id"), F.col("first.like_count").alias("likes"),
        (F.log1p("last.like_count") - F.log1p("first.like_count")).alias("growth"),
        age("first.audit_ts").alias("from_age"), age("last.audit_ts").alias("to_age"))


def expected_growth(settling_days: float) -> Column:
    """Log gain between two ages when likes approach their final count exponentially."""
    def reached(age: str) -> Column:
        return F.log(-F.expm1(-F.col(age) / F.lit(settling_days)))
    return reached("to_age") - reached("from_age")


def unusual_like_growth(growth: DataFrame, threshold: float = 3.5, prior_posts: int = 5) -> DataFrame:
    """Rows of :func:`like_growth` far from what the post's age and owner explain.

    Likes grow quickly after upload and then settle, so growth is first
    compared with one settling curve for all posts, whose time scale is the
    candidate with the least mean absolute error.  What is left is compared
    with its owner's median and spread.  Both are drawn towards those of all
    posts of that age as if the owner had ``prior_posts`` such posts more, so
    owners with few posts and owners with perfectly steady ones are judged
    too.  The spread is never below the chance variation of the expected
    count.  Bought likes show as ``fast``, removed likes as ``slow``.
    """
    errors = growth.agg(*[F.avg(F.abs(F.col("growth") - expected_growth(d))).alias(str(i))
                          for i, d in enumerate(SETTLING_DAYS)]).first()
    best = min(range(len(SETTLING_DAYS)), key=lambda i: (errors[i] is None, errors[i] or 0.0))
    left = growth.withColumns({
        "expected": expected_growth(SETTLING_DAYS[best]),
        "age_band": F.floor(F.log2(F.col("from_age"))),
    }).withColumn("excess", F.col("growth") - F.col("expected"))
    bands = left.groupBy("age_band").agg(F.percentile_approx(F.abs("excess"), 0.5, ACCURACY).alias("band_spread"))
    owners = left.groupBy(F.col("user_id").alias("owner")).agg(
        F.percentile_approx("excess", 0.5, ACCURACY).alias("owner_median"), F.count(F.lit(1)).alias("owner_posts"))
    weight = F.col("owner_posts") / (F.col("owner_posts") + F.lit(prior_posts))
    centred = (
        left.join(owners, F.col("user_id").eqNullSafe(F.col("owner"))).drop("owner")
        .withColumn("usual", weight * F.col("owner_median"))
        .withColumn("distance", F.col("excess") - F.col("usual"))
    )
    spreads = centred.groupBy(F.col("user_id").alias("owner")).agg(
        F.percentile_approx(F.abs("distance"), 0.5, ACCURACY).alias("owner_spread"))
    chance = F.lit(1.0) / F.sqrt((F.lit(1.0) + F.col("likes")) * F.exp("expected"))
    spread = F.lit(1.4826) * (weight * F.col("owner_spread") + (F.lit(1.0) - weight) * F.col("band_spread"))
    return (
        centred.join(spreads, F.col("user_id").eqNullSafe(F.col("owner")))
        .join(bands, "age_band")
        .withColumn("robust_z", F.col("distance") / F.greatest(spread, chance))
        .where(F.abs("robust_z") > threshold)
        .select("post_unique_code", "user_id", "growth", (F.col("expected") + F.col("usual")).alias("usual_growth"),
                "robust_z", F.when(F.col("robust_z") > 0, F.lit("fast")).otherwise(F.lit("slow")).alias("direction"))
    )


def engagement_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose likes grew far faster or slower than their age and owner explain."""
    path = new_work_dir(spark, "like-growth")
    # One narrow row per post, written once because several aggregates read it.
    like_growth(decoded(spark, root, "account_post")).write.parquet(f"{path}/growth")
    return unusual_like_growth(spark.read.parquet(f"{path}/growth"))
