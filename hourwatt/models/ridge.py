"""Linear baseline: MLlib ridge regression on the same features as the boosted-tree model."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, posexplode, stddev_pop, when

from hourwatt.operators.features import FEATURE_COLUMNS, feature_array


def fit_ridge(train_df: DataFrame, l2_penalty: float = 0.001) -> Column:
    """Fit a ridge regression and return its prediction as a column expression, which is null if ``train_df`` is empty.

    Minimises the mean squared error plus ``l2_penalty`` times the squared weights of the standardised features.
    Constant features are dropped, and the intercept is not penalised.
    """
    columns = (*FEATURE_COLUMNS, "target")
    values_df = train_df.select(
        posexplode(feature_array(columns)).alias("input", "value")
    )
    stddev = when(F.min("value") < F.max("value"), stddev_pop("value"))
    column_stats = (
        values_df.groupBy("input")
        .agg(avg("value").alias("mean"), stddev.alias("spread"))
        .collect()
    )
    if not column_stats:
        return lit(None).cast("double")
    *feature_stats, target_stats = sorted(column_stats)
    scaled_features = [
        _standardize(name, stats)
        for name, stats in zip(FEATURE_COLUMNS, feature_stats)
        if stats.spread
    ]
    if not (scaled_features and target_stats.spread):
        return lit(target_stats.mean)

    # MLlib divides its penalty by the target's standard deviation, so the target is standardised too.
    scaled_df = train_df.select(
        array_to_vector(array(*scaled_features)), _standardize("target", target_stats)
    )
    model = LinearRegression(regParam=l2_penalty, solver="normal").fit(
        scaled_df.toDF("features", "label")
    )
    terms = (
        float(weight) * column
        for weight, column in zip(model.coefficients, scaled_features)
    )
    return sum(terms, lit(model.intercept)) * target_stats.spread + target_stats.mean


def _standardize(name: str, stats: Row) -> Column:
    return (col(name) - stats.mean) * (1 / stats.spread)
