"""Forecasts, anomaly flags and trend-shape groups for each organisation.

All three work per organisation over its monthly series, which is bounded by
the calendar, and use Spark's own aggregates: least-squares regression
aggregates for the forecast, exact medians for the anomaly scores, and
Spark ML's k-means (k-means|| initialisation) for the shape groups.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpanel.functions.measures import emergency_total
from edpanel.functions.periods import add_months_to_period, month_index
from edpanel.operators.cohort import period_ordinals
from edpanel.schema import ENTITY, LONG_WAIT, PERIOD

# Scale that turns a median absolute deviation into a standard deviation for
# normally distributed data.
MAD_TO_SD = 1.4826


def _emergency_rows(facts: DataFrame) -> DataFrame:
    return facts.groupBy(ENTITY, PERIOD).agg(F.sum(emergency_total()).alias("EmergencySum"))


def forecast_emergency_next_month(facts: DataFrame, fade: float = 0.9,
                                  ridge: float = 1.0) -> DataFrame:
    """Forecast each organisation's emergency total for the month after its last report.

    The forecast extends a line fitted to all of the organisation's reports by
    least squares.  A report's weight shrinks by ``fade`` with every month of
    its age, and ``ridge`` keeps the slope near 0 until enough months support
    one, so a single report forecasts itself.  Forecasts are not negative.
    """
    rows = _emergency_rows(facts).withColumn("m", month_index(F.col(PERIOD)))
    last = rows.groupBy(ENTITY).agg(F.max("m").alias("last_m"), F.max(PERIOD).alias("last_period"))
    x = (F.col("m") - F.col("last_m")).cast("double")
    y = F.col("EmergencySum").cast("double")
    weight = F.pow(F.lit(fade), -x)
    sums = (rows.join(last, ENTITY).groupBy(ENTITY, "last_period")
            .agg(F.count(F.lit(1)).alias("points"), F.sum(weight).alias("w"),
                 F.sum(weight * x).alias("wx"), F.sum(weight * y).alias("wy"),
                 F.sum(weight * x * x).alias("wxx"), F.sum(weight * x * y).alias("wxy")))
    mean_x, mean_y = F.col("wx") / F.col("w"), F.col("wy") / F.col("w")
    slope = (F.col("wxy") - F.col("wx") * mean_y) / (F.col("wxx") - F.col("wx") * mean_x + ridge)
    return (sums.withColumn("slope_per_month", slope)
            .select(ENTITY, "last_period",
                    add_months_to_period(F.col("last_period"), 1).alias("forecast_period"),
                    F.greatest(mean_y + F.col("slope_per_month") * (1 - mean_x), F.lit(0.0)).alias("forecast"),
                    F.col("points").cast("bigint").alias("points"), "slope_per_month"))


def detect_anomalous_months(facts: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Organisation-months whose long waits or emergency total depart sharply
    from that organisation's usual level.

    The score is |value - median| over a scale that joins the usual spread of
    the organisation's own months (1.4826 * MAD) with the spread that a count
    of the median's size has by chance.  The scale is never 0, so a jump in an
    otherwise constant series is scored too; a month is flagged above ``threshold``.
    """
    rows = (facts.select(ENTITY, PERIOD, F.col(LONG_WAIT).cast("double").alias(LONG_WAIT),
                         emergency_total().cast("double").alias("EmergencySum")))
    long = rows.select(ENTITY, PERIOD, F.explode(F.array(
        F.struct(F.lit(LONG_WAIT).alias("measure"), F.col(LONG_WAIT).alias("value")),
        F.struct(F.lit("EmergencySum").alias("measure"), F.col("EmergencySum").alias("value")),
    )).alias("_m")).select(ENTITY, PERIOD, "_m.measure", "_m.value").where(F.col("value").isNotNull())
    centre = (long.groupBy(ENTITY, "measure")
              .agg(F.median("value").alias("median")))
    dev = long.join(centre, [ENTITY, "measure"]).withColumn(
        "deviation", F.abs(F.col("value") - F.col("median")))
    spread = dev.groupBy(ENTITY, "measure").agg(F.median("deviation").alias("mad"))
    scale = F.sqrt(F.pow(F.lit(MAD_TO_SD) * F.col("mad"), 2) + F.greatest("median", F.lit(1.0)))
    scored = dev.join(spread, [ENTITY, "measure"]).withColumn("score", F.col("deviation") / scale)
    return (scored.where(F.col("score") > threshold)
            .select(ENTITY, PERIOD, "measure", "value", "median", "mad", "score",
                    F.when(F.col("value") > F.col("median"), F.lit("high"))
                    .otherwise(F.lit("low")).alias("direction")))


def cluster_trend_shapes(facts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group organisations whose long-wait and emergency series have similar shapes.

    Each series is z-normalised per organisation (so size does not matter,
    only shape), laid out over the table's months (a missing month counts as
    the organisation's own mean) and the two series are clustered together
    with k-means.  A flat series is all zeros after normalisation.
    """
    rows = facts.groupBy(ENTITY, PERIOD).agg(F.sum(emergency_total()).alias("EmergencySum"),
                                             F.sum(LONG_WAIT).alias(LONG_WAIT))
    w = Window.partitionBy(ENTITY)
    z = {}
    for measure in ("EmergencySum", LONG_WAIT):
        v = F.coalesce(F.col(measure), F.lit(0)).cast("double")
        z[measure] = F.coalesce(F.try_divide(v - F.avg(v).over(w), F.stddev_pop(v).over(w)),
                                F.lit(0.0))
    shaped = rows.select(ENTITY, PERIOD, z["EmergencySum"].alias("ze"), z[LONG_WAIT].alias("zl"))
    periods = [r[PERIOD] for r in period_ordinals(facts).orderBy("ordinal").collect()]
    wide = (shaped.groupBy(ENTITY)
            .pivot(PERIOD, periods)
            .agg(F.first(F.coalesce("ze", F.lit(0.0))).alias("e"),
                 F.first(F.coalesce("zl", F.lit(0.0))).alias("l"))
            .na.fill(0.0))
    features = [c for c in wide.columns if c != ENTITY]
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(ENTITY, F.col("cluster").cast("int").alias("cluster"))
