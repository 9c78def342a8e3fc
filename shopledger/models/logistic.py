"""Logistic regression fitted with MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.session import checkpointed


def fit_probability(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a model of the boolean ``label`` and return its predicted probability as a column.

    ``features`` must be non-null SQL expressions. Unless both classes are present in
    ``examples``, the result is a constant: the smoothed positive rate.
    """
    feature_exprs = [f"CAST({feature} AS DOUBLE)" for feature in features]
    training = checkpointed(
        examples.select(
            array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
                "features"
            ),
            F.expr(f"CAST({label} AS DOUBLE) AS label"),
        )
    )
    total_count, positive_count = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=1 / total_count).fit(training)
    # Summation order varies between runs, so round the coefficients to remove floating-point noise.
    terms = (
        f"{weight:.7f}D * {expr}"
        for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.7f}D + {' + '.join(terms)})))")
