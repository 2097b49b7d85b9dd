"""Fit MLlib linear models on features defined as SQL expressions.

Each fit function takes a DataFrame with a ``held_out`` flag, trains only on the unflagged rows, and
returns the held-out rows with predictions. Features are expected to be centred on 0, and nulls are
imputed as 0. One all-zero example per class is added to the training set as a weak prior, which
keeps the fit defined when a class is missing or the training set is empty.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import quoted
from tallyline.sources.scratch import materialize

RIDGE_PENALTY = 1e-4


def default_holdout(id_col: str) -> str:
    """Return a SQL predicate that holds out rows whose id is divisible by five."""
    return f"{id_col} % 5 = 0"


def fit_predict_classifier(
    df: DataFrame, features: Sequence[str], label: str, classes: Sequence[str]
) -> DataFrame:
    """Add class probabilities (``chances``, in ``classes`` order) and the predicted class (``likeliest``)."""
    class_array = f"array({', '.join(map(quoted, classes))})"
    train_df, test_df = _split_train_test(
        df, features, f"array_position({class_array}, {label}) - 1", len(classes)
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-5).fit(train_df)
    return model.transform(test_df).select(
        *df.columns,
        vector_to_array("probability").alias("chances"),
        F.expr(f"{class_array}[int(prediction)] AS likeliest"),
    )


def fit_predict_regressor(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Add the least-squares ``prediction`` of ``label``. Training takes a single pass."""
    train_df, test_df = _split_train_test(df, features, label, 1)
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(train_df)
    return model.transform(test_df).select(*df.columns, "prediction")


def _split_train_test(
    df: DataFrame, features: Sequence[str], label: str, num_classes: int
) -> tuple[DataFrame, DataFrame]:
    imputed_features = ", ".join(
        f"coalesce(double({feature}), 0D)" for feature in features
    )
    examples = materialize(df).withColumn(
        "features", array_to_vector(F.expr(f"array({imputed_features})"))
    )
    zero_vector = array_to_vector(F.expr(f"array_repeat(0D, {len(features)})"))
    prior_df = df.sparkSession.range(num_classes, numPartitions=1).select(
        zero_vector, "id"
    )
    train_df = examples.filter("NOT held_out").selectExpr(
        "features", f"double({label}) AS label"
    )
    return train_df.union(prior_df), examples.filter("held_out")
