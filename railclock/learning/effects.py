"""Decompose delay into route and stop effects."""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, expr, lit

from railclock.operators.delays import DELAY
from railclock.storage.scratch import materialize

RIDGE_PENALTY = 10.0
MOST_ITERATIONS = 2000


def fit_route_and_stop_effects(
    latest_df: DataFrame, penalty: float = RIDGE_PENALTY, solver: str = "auto"
) -> DataFrame:
    """Fit the ridge model ``delay = mean + route effect + stop effect``; return one row per effect.

    The loss depends only on the count and mean of each (route, stop) pair's observations,
    so the fit uses one weighted row per pair. The penalty is applied as an extra row per
    effect, which avoids the scaling that Spark ML applies to its built-in regularisation.

    Above 4,096 effects the default ``solver`` is iterative. Raises ``RuntimeError`` if the
    fit does not converge.
    """
    pairs = materialize(
        latest_df.groupBy(
            col("route_id").alias("route"), col("stop_id").alias("stop")
        ).agg(count("*").alias("weight"), F.sum(DELAY).alias("total"))
    )
    effects = (
        pairs.unpivot("weight", ["route", "stop"], "effect_type", "effect_id")
        .groupBy("effect_type", "effect_id")
        .agg(F.sum("weight").alias("observations"))
    )
    mean_delay, pair_count = pairs.selectExpr(
        "sum(total) / sum(weight)", "count(*)"
    ).first()
    if not pair_count:
        return effects.withColumn("effect_seconds", lit(0.0))

    observations = pairs.select(
        expr("array('route ' || route, 'stop ' || stop)").alias("terms"),
        (col("total") / col("weight") - mean_delay).alias("label"),
        "weight",
    )
    terms_df = effects.withColumn(
        "terms", array(concat_ws(" ", "effect_type", "effect_id"))
    )
    penalties = terms_df.select(
        "terms", lit(0.0).alias("label"), lit(penalty).alias("weight")
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2 * pair_count
    )
    vectorizer_model = vectorizer.fit(observations)
    regression = LinearRegression(
        weightCol="weight",
        fitIntercept=False,
        solver=solver,
        maxIter=MOST_ITERATIONS,
        tol=1e-14,
    )
    model = regression.fit(
        vectorizer_model.transform(observations.unionByName(penalties))
    )
    if model.summary.totalIterations >= MOST_ITERATIONS:
        raise RuntimeError(
            f"the effects did not settle in {MOST_ITERATIONS} iterations"
        )
    return model.transform(vectorizer_model.transform(terms_df)).selectExpr(
        *effects.columns, "prediction AS effect_seconds"
    )
