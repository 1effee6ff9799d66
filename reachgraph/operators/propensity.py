"""Click propensity: the probability that a user clicks on a publisher."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, exp, expr, lit, log

from reachgraph.operators.skew import lookup_join
from reachgraph.workspace import run_concurrently, materialize

# Smoothing prior: pseudo-impressions at the global click rate, added to every user and item.
PRIOR_IMPRESSIONS = 6.0


def click_propensity(interactions: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Train on all but the latest ``holdout_days`` of ``log_date``, and score the held-out days.

    The model adds a user effect and an item effect to the global log odds of a click. Each effect
    comes from a smoothed click rate, so it is fitted in one aggregation regardless of the number
    of users, and is 0 for an unseen user or item. Returns one row per held-out cell with its
    ``n_interactions``, ``n_clicks`` and predicted ``probability``.
    """
    latest_date = interactions.agg(F.max("log_date")).first()[0]
    is_holdout = datediff(lit(latest_date).cast("date"), "log_date") < holdout_days
    cells = materialize(
        interactions.groupBy("user_id", "item_id", is_holdout.alias("recent")).agg(
            count("*").alias("n_interactions"), F.sum("rating").alias("n_clicks")
        )
    )
    n_rows, n_clicks = (
        cells.filter("NOT recent").groupBy().sum("n_interactions", "n_clicks").first()
    )
    global_ctr = ((n_clicks or 0) + 1) / ((n_rows or 0) + 2)
    intercept = math.log(global_ctr / (1 - global_ctr))

    def fit_effects(entity_col: str, output_col: str) -> DataFrame:
        clicks = F.sum("n_clicks") + PRIOR_IMPRESSIONS * global_ctr
        non_clicks = F.sum("n_interactions") + PRIOR_IMPRESSIONS - clicks
        effect = log(clicks / non_clicks) - intercept
        return materialize(
            cells.filter("NOT recent").groupBy(entity_col).agg(effect.alias(output_col))
        )

    user_effects, item_effects = run_concurrently(
        cells.sparkSession,
        lambda: fit_effects("user_id", "user_effect"),
        lambda: fit_effects("item_id", "item_effect"),
    )
    log_odds = intercept + expr("nvl(user_effect, 0) + nvl(item_effect, 0)")
    with_user_effects = lookup_join(
        cells.filter("recent"), user_effects, ["user_id"], "left"
    )
    return (
        lookup_join(with_user_effects, item_effects, ["item_id"], "left")
        .withColumn("probability", 1 / (1 + exp(-log_odds)))
        .select("user_id", "item_id", "n_interactions", "n_clicks", "probability")
    )
