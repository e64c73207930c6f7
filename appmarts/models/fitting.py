"""Fit generalised linear models (GLMs) with priors and report their evaluation metrics.

Every coefficient has a normal prior, and fitting finds the maximum a posteriori (MAP) estimate.
With no training data this is the prior mean, and the prior's influence shrinks as data grows, so
the same method works at any sample size. Each Newton step is one aggregation of a few dozen sums.
A fitted model is returned as a column expression, so scoring stays within Spark's generated code.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.scratch import materialize
from appmarts.sources.literals import create_literal_df
from appmarts.sources.tables import publish

logger = logging.getLogger(__name__)

# Convergence threshold on the next step's expected improvement in log probability.
TOLERANCE = 1e-3
MAX_STEPS = 60

# Metric name -> predictor name -> value.
Report = Mapping[str, Mapping[str, float | None]]


@dataclass(frozen=True)
class Term:
    """A feature with the mean and standard deviation of its coefficient's normal prior."""

    feature: Column
    prior: float = 0.0
    spread: float = 1.5


@dataclass(frozen=True)
class Family:
    """A GLM family's log partition function and its first two derivatives in the linear score."""

    log_partition: Callable[[Column], Column]
    mean: Callable[[Column], Column]
    variance: Callable[[Column], Column]


NORMAL = Family(
    lambda score: score * score / 2, lambda score: score, lambda score: F.lit(1.0)
)
POISSON = Family(F.exp, F.exp, F.exp)
BINOMIAL = Family(
    lambda score: F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))),
    lambda score: 1 / (1 + F.exp(-score)),
    lambda score: 0.5 / (1 + F.cosh(score)),
)


def fit_glm(
    examples: DataFrame,
    terms: Sequence[Term],
    label: Column,
    family: Family,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a GLM and return its prediction expression. Pass a constant term for an intercept."""
    features = [term.feature.cast("double") for term in terms]
    assembled_df = examples.select(
        F.array(*features), label.cast("double"), F.lit(weight)
    )
    training_df = materialize(assembled_df.toDF("x", "y", "weight"))
    prior = np.array([term.prior for term in terms], float)
    precision = np.array([term.spread**-2 for term in terms])

    best_coefs = prior
    best_loss = np.inf
    step = np.zeros(len(terms))
    for _ in range(MAX_STEPS):
        coefs = best_coefs - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            training_df, coefs, family
        )
        loss += precision @ (coefs - prior) ** 2 / 2
        if not loss <= best_loss:
            step = step / 2
            continue
        best_coefs = coefs
        best_loss = loss
        gradient = gradient + precision * (coefs - prior)
        step = np.linalg.lstsq(hessian + np.diag(precision), gradient)[0]
        if gradient @ step < TOLERANCE + 1e-12 * abs(loss):
            break
    else:
        logger.warning("the fit has not settled after %d steps", MAX_STEPS)
    return family.mean(_linear_predictor(features, best_coefs - step))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression with zero-mean priors and return its probability expression."""
    terms = [Term(F.lit(1), spread=3), *map(Term, features)]
    return fit_glm(examples, terms, F.col(label_col), BINOMIAL)


def _linear_predictor(features: Sequence[Column], coefs: np.ndarray) -> Column:
    return sum(x * coef for x, coef in zip(features, coefs.tolist(), strict=True))


def _compute_loss_and_derivatives(
    training_df: DataFrame, coefs: np.ndarray, family: Family
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log likelihood of the training data, its gradient and its Hessian."""
    n_coefs = len(coefs)
    score = F.col("score")
    weight = F.col("weight")
    scored = training_df.withColumn(
        "score", _linear_predictor([F.col("x")[i] for i in range(n_coefs)], coefs)
    )
    contributions = scored.select(
        "x",
        (weight * (family.log_partition(score) - F.col("y") * score)).alias("loss"),
        (weight * (family.mean(score) - F.col("y"))).alias("residual"),
        (weight * family.variance(score)).alias("curvature"),
    )
    rows, columns = np.triu_indices(n_coefs)
    summands = ["loss", *(f"residual * x[{i}]" for i in range(n_coefs))]
    summands += [
        f"curvature * x[{i}] * x[{j}]" for i, j in zip(rows, columns, strict=True)
    ]
    sums = np.array(
        contributions.selectExpr(
            *[f"zeroifnull(sum({expr}))" for expr in summands]
        ).first()
    )
    hessian = np.empty((n_coefs, n_coefs))
    hessian[rows, columns] = hessian[columns, rows] = sums[1 + n_coefs :]
    return sums[0], sums[1 : 1 + n_coefs], hessian


def compute_mean_squared_errors(
    scored: DataFrame, label_col: str, predictions: Mapping[str, Column]
) -> dict[str, float | None]:
    """Compute the mean squared error of each prediction and of the best constant baseline."""
    label = F.col(label_col).cast("double")
    errors = [
        F.avg((value - label) ** 2).alias(name) for name, value in predictions.items()
    ]
    return scored.agg(*errors, F.var_pop(label).alias("best_constant")).first().asDict()


def area_under_roc(scored: DataFrame, label_col: str, score_col: str) -> float:
    """Compute ROC AUC, the probability that a positive row scores higher than a negative one."""
    scores_and_labels = scored.select(
        F.col(score_col).cast("double"), F.col(label_col).cast("double")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, numBins=0
    )
    return evaluator.evaluate(scores_and_labels)


def publish_report(
    spark: SparkSession, report: Report, output_dir: str | None, model_name: str
) -> None:
    """Log the model and baseline metrics and publish them as the ``<model_name>_report`` table."""
    rows = []
    for metric, values in report.items():
        logger.info("%s, %s: %s", model_name, metric, dict(values))
        rows += [(metric, predictor, value) for predictor, value in values.items()]
    report_df = create_literal_df(
        spark, rows, "measure string, predictor string, value double"
    )
    publish(report_df, output_dir, f"{model_name}_report")
