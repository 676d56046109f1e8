"""Customer lifetime value (CLTV). The operators take customer rows with ``frequency`` and ``monetary`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.defaults import PROFIT_MARGIN, QUINTILES
from tillcast.functions.amounts import fill_zero, net_sum, ratio
from tillcast.operators.lookups import with_group_values
from tillcast.operators.quantiles import quantile_bucket
from tillcast.workspace import materialize

LIFETIME_FEATURES = (
    "avg_order_value",
    "purchase_frequency",
    "profit_margin",
    "customer_value",
    "cltv",
)


def with_repeat_rates(counts: DataFrame) -> DataFrame:
    """Add ``repeat_rate`` and its complement ``churn_rate`` to counts of ``customers`` and ``repeat_customers``."""
    repeat_rate = ratio("repeat_customers", "customers")
    return counts.withColumns(
        {"repeat_rate": repeat_rate, "churn_rate": 1 - repeat_rate}
    )


def repeat_churn_rate(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the repeat rate (the share of customers with more than one order) and its complement, the churn rate."""
    repeat_count = F.count_if(F.col("frequency") > 1).alias("repeat_customers")
    return with_repeat_rates(
        customers.groupBy(*by).agg(F.count("*").alias("customers"), repeat_count)
    )


def customer_lifetime_value(
    customers: DataFrame, margin: float = PROFIT_MARGIN, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cltv`` and its components. The input is read twice, so materialize it first if it is expensive to compute.

    ``cltv`` is average order value times purchase frequency, divided by the population's churn rate, times profit to
    date. It is null for a customer without orders and when the churn rate is zero.
    """
    population = repeat_churn_rate(customers, by).select(
        *by, F.col("customers").alias("_population"), "churn_rate"
    )
    order_value = ratio("monetary", "frequency")
    frequency = ratio("frequency", "_population")
    profit = F.col("monetary").cast("double") * margin
    return with_group_values(customers, population, by).select(
        *customers.columns,
        order_value.alias("avg_order_value"),
        frequency.alias("purchase_frequency"),
        profit.alias("profit_margin"),
        (order_value * frequency).alias("customer_value"),
        "churn_rate",
        (ratio(order_value * frequency, "churn_rate") * profit).alias("cltv"),
    )


def lifetime_value_tiers(
    customers: DataFrame, margin: float = PROFIT_MARGIN, num_tiers: int = QUINTILES
) -> DataFrame:
    """Summarise value and ``next_spend`` by CLTV quantile tier. Tier 0 holds customers with a null CLTV.

    CLTV is proportional to the square of net spend. Tiers are bucketed on exact absolute net spend, so rounding errors
    never put customers of equal value in different tiers.
    """
    cltv_df = customer_lifetime_value(materialize(customers), margin)
    cltv_df = cltv_df.withColumn(
        "size", F.when(F.col("cltv").isNotNull(), F.abs("monetary"))
    )
    summary = materialize(
        quantile_bucket(cltv_df, ["size"], num_tiers)
        .groupBy(fill_zero("size_bucket").alias("tier"))
        .agg(
            F.count("*").alias("customers"),
            net_sum("monetary").alias("monetary"),
            F.min("cltv").alias("min_cltv"),
            F.max("cltv").alias("max_cltv"),
            F.sum("cltv").alias("cltv"),
            net_sum("next_spend").alias("next_spend"),
        )
    )
    summary = with_group_values(
        summary, summary.agg(F.sum("cltv").alias("all_cltv")), by=()
    )
    share = ratio("cltv", "all_cltv").alias("cltv_share")
    return summary.select(
        "tier", "customers", "monetary", "min_cltv", "max_cltv", share, "next_spend"
    )
