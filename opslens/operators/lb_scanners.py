"""Detect vulnerability scanners by their behaviour, regardless of the user agent they report."""

import json
import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    element_at,
    exp,
    floor,
    from_json,
    lit,
    var_pop,
)

from opslens.functions.basics import fill_null
from opslens.functions.text import md5_prefix_to_long
from opslens.functions.web import is_client_error, is_known_scanner, uri_path
from opslens.operators.joins import lookup_join
from opslens.workspace import materialize

# Additive smoothing: benign pseudo-counts that limit the influence of a single request.
PRIOR_REQUESTS = 2
PRIOR_VISITORS = 5

# The model must beat the baseline by this many standard errors (one-sided test, p < 0.01).
SIGNIFICANCE_Z_SCORE = 2.33

# IP addresses are hashed into four folds. These are the training folds; fold 0 is held out.
_FOLDS = (1, 2, 3)

# Scores are quantized to this many levels for ranking, which bounds the rows sent to the driver.
_SCORE_LEVELS = 10_000

# Risks are summed as integer millionths, since floating-point sums are order-dependent.
_RISK_SCALE = 1_000_000


def compute_scanner_scores(log: DataFrame) -> DataFrame:
    """Score each client from 0 to 1 by how closely its behaviour matches known scanners.

    A quarter of the IP addresses are ``held_out`` for evaluation. The model is a logistic
    regression on status codes, HTTP methods, request hours and path risk; user agents only provide
    the label. The model is used only if it significantly outperforms the baseline, the client's
    404 rate, by AUC in 3-fold cross-validation. Otherwise the baseline is the score. If the
    training set lacks either class, every score is 0.
    """
    clients = materialize(_aggregate_client_behaviour(log))
    training = clients.where(~col("held_out"))
    fold = floor(md5_prefix_to_long("source_ip", 1) / 4).cast("int")
    label_folds = training.select("is_scanner", fold).distinct().collect()
    score = (
        _not_found_share()
        if len({label for label, _ in label_folds}) == 2
        else lit(0.0)
    )
    if len(label_folds) == 2 * len(_FOLDS):
        fold_scores = [
            _fit_model(training.where(fold != fold_id)) for fold_id in _FOLDS
        ]
        gain, stderr = _compute_auc_gain(
            training, element_at(array(*fold_scores), fold), score
        )
        if gain > SIGNIFICANCE_Z_SCORE * stderr:
            score = sum(fold_scores) / len(fold_scores)
    return clients.select("source_ip", "is_scanner", "held_out", score.alias("score"))


def _fit_model(clients: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    features = _features()
    examples = clients.select(
        array_to_vector(array(*features)).alias("features"),
        col("is_scanner").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-5).fit(examples)
    # Round the coefficients to remove floating-point noise caused by task ordering.
    weights = [round(float(weight), 4) for weight in model.coefficients]
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 4)))))


def _compute_auc_gain(
    clients: DataFrame, score: Column, baseline: Column
) -> tuple[float, float]:
    """Return the ROC AUC gain of ``score`` over ``baseline`` and its standard error.

    Uses the paired test of DeLong, DeLong and Clarke-Pearson (1988). The variance of one randomly
    ranked client is added to each class, so that very small samples do not understate the
    uncertainty.
    """
    gain = _placement_value(clients, score) - _placement_value(clients, baseline)
    stats = (
        clients.groupBy("is_scanner")
        .agg(F.count("*"), avg(gain), var_pop(gain))
        .collect()
    )
    variance = sum(
        (count * class_var + 1 / 6) / count**2 for _, count, _, class_var in stats
    )
    return round(stats[0][2], 9), round(math.sqrt(variance), 9)


def _placement_value(clients: DataFrame, score: Column) -> Column:
    """Return the fraction of the opposite class that is ranked correctly against each client."""
    score_level = F.round(score * _SCORE_LEVELS).cast("int")
    counts = np.zeros((2, _SCORE_LEVELS + 1))
    for is_scanner, level, count in (
        clients.groupBy("is_scanner", score_level).count().collect()
    ):
        counts[int(is_scanner), level] = count
    others_below, scanners_below = (counts.cumsum(1) - counts / 2) / counts.sum(
        1, keepdims=True
    )
    placements_json = json.dumps([(1 - scanners_below).tolist(), others_below.tolist()])
    placements_by_label = from_json(lit(placements_json), "array<array<double>>")
    return placements_by_label[col("is_scanner").cast("int")][score_level]


def _not_found_share() -> Column:
    return col("not_found") / col("requests")


def _request_signals() -> dict[str, Column]:
    """Return the per-request boolean signals, keyed by name."""
    return {
        "not_found": col("lb_status") == "404",
        "refused": is_client_error("lb_status") & (col("lb_status") != "404"),
        "not_get": col("http_method") != "GET",
        "at_night": col("log_hour") < 6,
    }


def _features() -> list[Column]:
    requests = col("requests")
    return [
        _not_found_share(),
        *(col(signal) / (requests + PRIOR_REQUESTS) for signal in _request_signals()),
        col("total_risk") / requests / _RISK_SCALE,
        col("top_risk") / _RISK_SCALE,
    ]


def _aggregate_client_behaviour(log: DataFrame) -> DataFrame:
    """Aggregate the label, signal counts and path risk for each client.

    A path's risk is the fraction of scanners among the training clients that visit it. The
    client's own visit is excluded (leave-one-out encoding) to prevent target leakage.
    """
    count_cols = ["requests", *_request_signals()]
    visits = materialize(
        log.groupBy("source_ip", uri_path("uri").alias("path")).agg(
            F.max(is_known_scanner("user_agent")).alias("known"),
            F.count("*").alias("requests"),
            *(
                count_if(condition).alias(name)
                for name, condition in _request_signals().items()
            ),
        )
    )
    scanners = (
        visits.where("known")
        .select("source_ip", lit(True).alias("is_scanner"))
        .distinct()
    )
    labelled = (
        lookup_join(visits, scanners, "source_ip", "left")
        .fillna({"is_scanner": False})
        .withColumn("held_out", md5_prefix_to_long("source_ip", 1) < 4)
    )
    is_training = ~col("held_out")
    path_stats = (
        labelled.where(is_training)
        .groupBy("path")
        .agg(F.count("*").alias("visitors"), count_if("is_scanner").alias("scanners"))
        .where(col("scanners") > 0)
    )
    other_scanners = col("scanners") - (is_training & col("is_scanner")).cast("int")
    other_visitors = col("visitors") - is_training.cast("int")
    risk = fill_null(
        floor(_RISK_SCALE * other_scanners / (other_visitors + PRIOR_VISITORS)), 0
    )
    return (
        lookup_join(labelled, path_stats, "path", "left")
        .groupBy("source_ip", "is_scanner", "held_out")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.sum(risk * col("requests")).alias("total_risk"),
            F.max(risk).alias("top_risk"),
        )
    )
