"""Test that per-customer tables use shuffle joins and are never collected to the driver for broadcast."""

import re

from tillcast.models.settings import TreeSettings
from tillcast.plans import models

STUMP_SETTINGS = TreeSettings(folds=2, max_rounds=1, depth=1)


def get_customer_join_types(scores_df):
    """Run the query and return the join strategies used on ``customer_id`` in its initial and final plans."""
    assert scores_df.collect()
    return set(
        re.findall(
            r"(\w+Join) \[customer_id",
            scores_df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def test_out_of_fold_scores_and_categories_use_sort_merge_join(spark, predictable_dir):
    assert get_customer_join_types(
        models.categorical_tree_fit(spark, predictable_dir, trees=STUMP_SETTINGS)
    ) == {"SortMergeJoin"}


def test_fresh_and_reloaded_scores_use_sort_merge_join(spark, predictable_dir):
    assert get_customer_join_types(
        models.score_with_saved_trees(spark, predictable_dir, trees=STUMP_SETTINGS)
    ) == {"SortMergeJoin"}
