"""Feature preprocessing: label encoding, median imputation and vector assembly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.lookups import broadcast_if_small, with_group_values
from tillcast.operators.quantiles import exact_median
from tillcast.operators.ranking import ordinal_rank
from tillcast.session import create_small_dataframe


def require_columns(df: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise ``ValueError`` if any required feature column is missing."""
    existing_cols = set(df.columns)
    missing = [name for name in required_cols if name not in existing_cols]
    if missing:
        raise ValueError(f"The input lacks the features {missing}")


def category_vocabulary(
    df: DataFrame, features: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return ``feature, category, code`` for each non-null value of the categorical features, plus any ``aggs``.

    The code is the category's 0-based index in lexicographic order, regardless of frequency. Pass training and scoring
    rows together so that both get the same codes.
    """
    id_cols = [name for name in df.columns if name not in features]
    unpivoted = df.unpivot(id_cols, list(features), "feature", "category").filter(
        F.col("category").isNotNull()
    )
    keys = ["feature", "category"]
    categories = (
        unpivoted.groupBy(*keys).agg(*aggs)
        if aggs
        else unpivoted.select(*keys).distinct()
    )
    code = (F.col("rank") - 1).cast("int").alias("code")
    return ordinal_rank(categories, ["category"], ["feature"]).select(
        *keys, code, *categories.columns[len(keys) :]
    )


def label_encode(
    df: DataFrame, vocabulary: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace each categorical feature with its code. Out-of-vocabulary categories become null."""
    vocabulary = broadcast_if_small(vocabulary)
    for feature in features:
        codes = vocabulary.filter(F.col("feature") == feature).selectExpr(
            "category AS _category", "code AS _code"
        )
        joined = df.join(codes, F.col(feature) == F.col("_category"), "left")
        df = joined.withColumn(feature, F.col("_code")).drop("_category", "_code")
    return df


def feature_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot numeric features into ``feature, value`` rows, dropping nulls and NaNs."""
    numeric_df = df.select(*[F.col(name).cast("double") for name in features])
    return numeric_df.unpivot([], list(features), "feature", "value").dropna(
        subset="value"
    )


def training_medians(train_df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each feature that has at least one non-missing value."""
    if not features:
        return {}
    return dict(
        exact_median(feature_values(train_df, features), "value", ["feature"]).collect()
    )


def feature_profile(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Profile each numeric feature per group: row, positive-label and null counts, min, max, mean and exact median."""
    values = df.select(
        *by, "label", F.posexplode(assemble_vector(features)).alias("at", "value")
    )
    stats = values.groupBy(*by, "at").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    medians = exact_median(values, "value", [*by, "at"]).withColumnRenamed(
        "median", "median_value"
    )
    feature_names = F.broadcast(
        create_small_dataframe(
            df.sparkSession, enumerate(features), "at int, feature string"
        )
    )
    profile = with_group_values(stats, medians, [*by, "at"]).join(feature_names, "at")
    return profile.select(
        *by, "feature", *stats.drop(*by, "at").columns, "median_value"
    )


def _is_missing(col_name: str) -> Column:
    return F.col(col_name).isNull() | F.isnan(col_name)


def features_with_missing_values(features: Sequence[str]) -> Column:
    """Return an aggregate expression listing the features that contain a null or NaN."""
    names_if_missing = [
        F.when(F.bool_or(_is_missing(name)), name).otherwise("") for name in features
    ]
    return F.array_remove(F.array(F.lit(""), *names_if_missing), "")


def fill_medians(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Replace missing values with the given medians. Imputed columns become doubles, as a median may be fractional."""
    imputed_cols = {
        name: F.when(_is_missing(name), median).otherwise(F.col(name))
        for name, median in medians.items()
    }
    return df.withColumns(imputed_cols)


def median_impute(
    df: DataFrame, features: Sequence[str], is_training: Column
) -> DataFrame:
    """Impute missing values in all rows with training medians. Features with no missing values are unchanged."""
    (features_to_impute,) = df.agg(features_with_missing_values(features)).first()
    return fill_medians(
        df, training_medians(df.filter(is_training), features_to_impute)
    )


def assemble_vector(features: Sequence[str]) -> Column:
    """Assemble the features into one unscaled ``array<double>``, preserving nulls."""
    return F.expr(
        f"array({', '.join(f'CAST(`{name}` AS DOUBLE)' for name in features)})"
    )
