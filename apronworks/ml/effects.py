"""Estimate the effects of severity and the predictive protocol on the odds of failure."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from apronworks.fleet.vocabulary import PREDICTIVE_PROTOCOL
from apronworks.functions import flag
from apronworks.ml.examples import Examples
from apronworks.ml.features import SEED, TEST, TEST_SHARE
from apronworks.ml.logistic import fit_logistic
from apronworks.sources.tables import create_literal_df
from apronworks.stats.labels import LABEL
from apronworks.stats.roc import roc_auc

EFFECT_FEATURES = ("avg_severity", "max_severity", "protocol")
TERMS = ("intercept", *EFFECT_FEATURES)

_TERMS_SCHEMA = (
    "term string, coefficient double, direction string, components bigint, test_rows bigint, "
    "test_auc double"
)


class Effects(NamedTuple):
    """The fitted coefficients, one row per term, and the holdout scores used to compute ``test_auc``."""

    terms: DataFrame
    held_out: DataFrame


def _prepare_examples(outcomes: DataFrame, test_share: float, seed: int) -> Examples:
    df = outcomes.withColumn(
        "protocol", flag("maintenance_protocol", PREDICTIVE_PROTOCOL).cast("int")
    )
    return Examples.prepare(df, EFFECT_FEATURES, (), test_share, seed, stratified=False)


def fit_effects_with_holdout(
    outcomes: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> Effects:
    """Fit a logistic regression on a training split of the labelled outcomes and evaluate it on the rest.

    Raises an error if the training split contains only one class.
    """
    spark = outcomes.sparkSession
    examples = _prepare_examples(outcomes, test_share, seed)
    classifier = fit_logistic(examples)
    scores_df = classifier.scores(examples.part(TEST))
    auc = roc_auc(scores_df, col(LABEL) == 1, "probability").first().auc
    fit_stats = (examples.count(), examples.count(TEST), auc)
    terms = [
        (term, coefficient, "INCREASES" if coefficient > 0 else "DECREASES", *fit_stats)
        for term, coefficient in zip(TERMS, classifier.weights)
    ]
    return Effects(create_literal_df(spark, terms, _TERMS_SCHEMA), scores_df)


def fit_effects_on_all_data(outcomes: DataFrame) -> DataFrame:
    """Fit the coefficients on all labelled outcomes. They are null if only one class is present."""
    examples = _prepare_examples(outcomes, test_share=0.0, seed=SEED)
    coefficients = [None] * len(TERMS)
    if examples.has_both_classes:
        coefficients = fit_logistic(examples).weights
    return create_literal_df(
        outcomes.sparkSession,
        [
            (term, coefficient, examples.count())
            for term, coefficient in zip(TERMS, coefficients)
        ],
        "term string, coefficient double, components bigint",
    )
