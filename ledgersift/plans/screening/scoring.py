"""Rank new screening alerts with a model trained on earlier analyst verdicts.

The model is a logistic regression on name similarity, the message field and the rule that fired.
A score only orders the review queue; it never closes an alert.
"""

from __future__ import annotations

import logging
import math
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    exp,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    rint,
    sort_array,
    transform,
    zip_with,
)

from ledgersift.functions.dates import Period
from ledgersift.functions.lists import select_item_fields
from ledgersift.functions.names import (
    edit_similarity,
    normalize_exact_name,
    name_words,
    jaccard_similarity,
)
from ledgersift.operators.rows import create_literal_df
from ledgersift.runtime import materialize_with_metric
from ledgersift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL, SCORES = "alert_model", "alert_scores"

CATEGORICAL_COLUMNS = ["field_path", "rule_code"]

REGULARIZATION = 0.01

_LABEL_EXPR = "CASE verdict WHEN 'TRUE_HIT' THEN 1D WHEN 'FALSE_HIT' THEN 0D END"
_MODEL_SCHEMA = "intercept double, weights array<double>, steps int, slots int"


@dataclass(frozen=True)
class FeatureResolution:
    """Quantization ``steps`` for similarities, and hash buckets (``slots``) for fields and rules.

    These bound the number of distinct training rows regardless of alert volume, without dropping
    any alerts. Different fields or rules can hash to the same bucket; more buckets reduce
    collisions.
    """

    steps: int = 20
    slots: int = 64


@dataclass(frozen=True)
class AlertModel:
    """A fitted model. With no weights, it gives every alert the same score."""

    intercept: float
    weights: list[float]
    resolution: FeatureResolution = FeatureResolution()

    @classmethod
    def fit(
        cls, alerts: DataFrame, resolution: FeatureResolution = FeatureResolution()
    ) -> AlertModel:
        """Train on the alerts that have a verdict.

        The alerts are scanned once and counted per combination of features and label. The optimizer
        then iterates over the aggregated rows, using the counts as sample weights.
        """
        labeled = alerts.withColumn("label", expr(_LABEL_EXPR)).filter(
            "label IS NOT NULL"
        )
        training_data, (true_hits, total) = materialize_with_metric(
            _with_feature_inputs(labeled, resolution)
            .groupBy("similarities", "slots", "label")
            .count(),
            expr("array(coalesce(sum(label * count), 0), coalesce(sum(count), 0))"),
        )
        if true_hits in (0, total):
            return cls(
                math.log((true_hits + 1) / (total - true_hits + 1)), [], resolution
            )
        estimator = LogisticRegression(
            weightCol="count", regParam=REGULARIZATION, tol=1e-4
        )
        features = array_to_vector(_build_feature_vector(resolution))
        model = estimator.fit(training_data.withColumn("features", features))
        return cls(model.intercept, model.coefficients.toArray().tolist(), resolution)

    @classmethod
    def load(cls, warehouse: Warehouse) -> AlertModel:
        """Load the model most recently published by :func:`publish_scores`."""
        intercept, weights, *resolution = warehouse.read(MODEL).first()
        return cls(intercept, weights, FeatureResolution(*resolution))

    def score(self, alerts: DataFrame) -> DataFrame:
        """Add ``score``, the estimated probability that the alert is a true hit."""
        log_odds = lit(self.intercept)
        if self.weights:
            terms = zip_with(
                _build_feature_vector(self.resolution),
                lit(self.weights),
                lambda x, w: x * w,
            )
            log_odds = aggregate(terms, log_odds, lambda acc, term: acc + term)
        score = (1 / (1 + exp(-log_odds))).alias("score")
        return _with_feature_inputs(alerts, self.resolution).select(
            *alerts.columns, score
        )


def explode_alerts(messages: DataFrame) -> DataFrame:
    """Return one row per hit, with its 1-based position in the message as ``hit_no``."""
    pruned_hits = select_item_fields(
        "hits", ["detected_name", "list_name", *CATEGORICAL_COLUMNS, "verdict"]
    )
    hits = messages.select(
        "message_key", posexplode(pruned_hits).alias("position", "hit")
    )
    return hits.selectExpr("message_key", "position + 1 AS hit_no", "hit.*")


def train_and_score(
    messages: DataFrame,
    period: Period,
    warehouse: Warehouse,
    resolution: FeatureResolution = FeatureResolution(),
) -> float | None:
    """Train on the alerts before ``period``, then call :func:`publish_scores` for that period."""
    model = AlertModel.fit(
        explode_alerts(messages.filter(period.follows("created"))), resolution
    )
    return publish_scores(model, messages, period, warehouse)


def publish_scores(
    model: AlertModel, messages: DataFrame, period: Period, warehouse: Warehouse
) -> float | None:
    """Publish the scores of a period's alerts, together with the model that produced them.

    Returns the area under the ROC curve for the scored alerts that have a verdict, or None unless
    both classes are present.
    """
    scored = model.score(explode_alerts(messages.filter(period.contains("created"))))
    model_row = model.intercept, model.weights, *astuple(model.resolution)
    with warehouse.publish() as publication:
        publication.replace(
            MODEL, create_literal_df(warehouse.spark, [model_row], _MODEL_SCHEMA)
        )
        write_result = publication.replace(
            SCORES,
            scored.select("message_key", "hit_no", "verdict", "score"),
            has_both=expr(f"min({_LABEL_EXPR}) < max({_LABEL_EXPR})"),
        )
    auc = (
        area_under_roc(write_result.rows) if write_result.measures["has_both"] else None
    )
    log.info("scored %d alerts; area under the ROC curve: %s", write_result.count, auc)
    return auc


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC: the probability that a true hit ranks above a false hit."""
    labeled = scored.selectExpr("score", f"{_LABEL_EXPR} AS label").filter(
        "label IS NOT NULL"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labeled)


def _with_feature_inputs(alerts: DataFrame, resolution: FeatureResolution) -> DataFrame:
    tokenized = alerts.withColumns(
        {"found": name_words("detected_name"), "listed": name_words("list_name")}
    )
    similarities = [
        edit_similarity(
            normalize_exact_name("detected_name"), normalize_exact_name("list_name")
        ),
        edit_similarity(
            *(array_join(sort_array(tokens), " ") for tokens in ("found", "listed"))
        ),
        edit_similarity(get("found", 0), get("listed", 0)),
        jaccard_similarity("found", "listed"),
    ]
    quantized = (
        rint(value * resolution.steps) / resolution.steps for value in similarities
    )
    buckets = (pmod(F.hash(column), resolution.slots) for column in CATEGORICAL_COLUMNS)
    return tokenized.withColumns(
        {"similarities": array(*quantized), "slots": array(*buckets)}
    )


def _build_feature_vector(resolution: FeatureResolution) -> Column:
    """Concatenate the similarities, their fourth powers and the one-hot encoded hash buckets.

    The fourth powers help the model distinguish near-identical names.
    """
    one_hot = f"transform(sequence(0, {resolution.slots - 1}), i -> double(i = slot))"
    return concat(
        "similarities",
        transform("similarities", lambda value: F.pow(value, 4)),
        expr(f"flatten(transform(slots, slot -> {one_hot}))"),
    )
