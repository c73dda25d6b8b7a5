"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.schemas import GUEST_USERNAME
from tillvoice.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = (30, 90, 180)


def predict_churn(
    sales: DataFrame, feedback: DataFrame, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Return the churn probability and actual outcome for each customer with sales before ``as_of``.

    Churn means no purchases in the ``horizon_days`` starting at ``as_of``. A logistic regression is trained on a
    snapshot from one horizon earlier, whose labels are known by ``as_of``. If the training set does not contain both
    classes, the probability falls back to a heuristic that increases with the days since the last purchase.
    """
    train_date = as_of - timedelta(horizon_days)
    snapshots = materialize(
        _build_snapshots(sales, feedback, [train_date, as_of], horizon_days)
    )
    features_df = snapshots.withColumn("features", array_to_vector("signals"))
    train_df = features_df.filter(F.col("as_of") == train_date).withColumn(
        "label", F.col("churned").cast("double")
    )
    current_df = features_df.filter(F.col("as_of") == as_of)

    if train_df.select("label").distinct().count() == 2:
        current_df = (
            LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5)
            .fit(train_df)
            .transform(current_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.col("recency") / (F.col("recency") + horizon_days)
    return current_df.select(
        "username", "churned", probability.alias("churn_probability")
    )


def _build_snapshots(
    sales: DataFrame, feedback: DataFrame, dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features (``signals``) and the forward-looking ``churned`` label per customer and date."""
    age = F.col("age")
    past_age = F.when(age > 0, age)

    def explode_snapshot_dates(df: DataFrame, date_col: str) -> DataFrame:
        registered_df = df.filter(
            F.col(date_col).isNotNull() & (F.col("username") != GUEST_USERNAME)
        )
        return registered_df.withColumn("as_of", F.explode(F.lit(dates))).withColumn(
            "age", F.date_diff("as_of", date_col)
        )

    visits = sales.groupBy("username", "sale_date").agg(
        F.sum("total_amount").alias("spent")
    )
    purchase_features = (
        explode_snapshot_dates(visits, "sale_date")
        .groupBy("username", "as_of")
        .agg(
            (F.count_if(age.between(1 - horizon_days, 0)) == 0).alias("churned"),
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            F.count(past_age).alias("visits"),
            F.sum(F.when(age > 0, F.col("spent"))).alias("spend"),
            *(
                F.count_if(past_age <= days).alias(f"visits_{days}")
                for days in ACTIVITY_WINDOW_DAYS
            ),
        )
        .filter(F.col("visits") > 0)
    )
    feedback_features = (
        explode_snapshot_dates(feedback, "feedback_date")
        .filter(age > 0)
        .groupBy("username", "as_of")
        .agg(
            F.count("*").alias("comments"),
            F.avg("sentiment_score").alias("mood"),
            F.avg(F.when(age <= horizon_days, F.col("sentiment_score"))).alias(
                "recent_mood"
            ),
        )
    )
    joined_df = purchase_features.join(feedback_features, ["username", "as_of"], "left")
    return joined_df.select(
        "username", "as_of", "churned", "recency", _feature_array().alias("signals")
    )


def _feature_array() -> Column:
    missed_visits = F.col("recency") * F.col("visits") / F.col("tenure")
    feature_cols = [
        "recency",
        "tenure",
        "visits",
        "spend",
        "comments",
        *(f"visits_{days}" for days in ACTIVITY_WINDOW_DAYS),
    ]
    log_features = [
        F.log1p(F.greatest(feature, F.lit(0)))
        for feature in (*feature_cols, missed_visits)
    ]
    return F.array(*log_features, F.zeroifnull("mood"), F.zeroifnull("recent_mood"))
