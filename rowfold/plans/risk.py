"""Predict which unchecked documents are most likely stale, using checked ones as training data.

A document becomes stale when its source order changes. The likelihood depends on its stored status
and how recently it was updated, so the model is the stale rate by status and week of last update.
Each rate is smoothed toward its parent group's rate (an m-estimate), which is also the fallback for
groups unseen in training. Fitting uses integer counts in a single pass, so it is deterministic.
"""

from pyspark.sql import DataFrame

from rowfold.functions.sql import named
from rowfold.functions.times import parse_utc_timestamp
from rowfold.operators.keyed import join_many_to_one
from rowfold.plans import expected

# Smoothing weight of the parent group's rate, as a pseudo-count of documents.
PRIOR_WEIGHT = 20

_WEEK_OF_UPDATE = (
    f"unix_seconds({parse_utc_timestamp('updated_at')}) DIV (7 * 24 * 3600)"
)

# Missing or malformed values get their own category, which is often predictive.
_FEATURES = {
    "status_group": "nvl(concat('=', status), 'none')",
    "week": f"nvl(string({_WEEK_OF_UPDATE}), 'none')",
}


def build_labelled_features(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each document's model inputs with an `outdated` label derived from the source."""
    current_statuses = expected.kept(orders).select(
        *named(document_id="order_id", current=expected.HEADER_FIELDS["status"])
    )
    return documents.join(current_statuses, "document_id", "left").selectExpr(
        "document_id",
        "status",
        "updated_at",
        "(status = current) IS NOT TRUE AS outdated",
    )


def fit(training_data: DataFrame) -> DataFrame:
    """Fit the model as a rollup of counts by status and week, by status (null `week`) and overall."""
    return (
        training_data.select("outdated", *named(**_FEATURES))
        .rollup(*_FEATURES)
        .agg(*named(documents="count(*)", outdated_documents="count_if(outdated)"))
    )


def score_documents(model: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each document's `risk` of being stale. Source data is not required."""
    global_rate = model.filter("status_group IS NULL").selectExpr(
        "(nvl(sum(outdated_documents), 0) + 1) / (nvl(sum(documents), 0) + 2)"
    )
    scored_documents = documents.select("*", *named(**_FEATURES)).withColumn(
        "risk", global_rate.scalar()
    )
    smoothed_risk = named(
        risk=f"(nvl(outdated_documents, 0) + {PRIOR_WEIGHT} * risk)"
        f" / (nvl(documents, 0) + {PRIOR_WEIGHT})"
    )
    status_counts = model.filter("week IS NULL").drop("week")
    for counts, join_keys in (
        (status_counts, ["status_group"]),
        (model, list(_FEATURES)),
    ):
        scored_documents = join_many_to_one(scored_documents, counts, join_keys, "left")
        scored_documents = scored_documents.select(
            *documents.columns, *_FEATURES, *smoothed_risk
        )
    return scored_documents.drop(*_FEATURES)
