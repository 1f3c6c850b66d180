"""A generalized linear model over smoothed target-encoded features.

For each categorical feature, such as student or teacher, the model stores per-key residuals from the
global mean. A regression then learns a weight for each feature. Encodings are stored as tables and
applied with joins, so the model scales to high-cardinality keys such as student ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from rollbook.functions.sql import exprs
from rollbook.plans.lineage import checkpoint
from rollbook.sources.store import Snapshot

# A small L2 penalty keeps the regression solvable when features are constant or collinear.
_RIDGE = 1e-5
# Logistic regression converges once no coefficient changes by more than this.
_TOLERANCE = 0.01
# Bins per unit of feature value when pre-aggregating examples for logistic regression.
_GRID_STEPS = 50
# Floating-point sums across partitions vary slightly between runs. Rounding keeps the model reproducible.
_WEIGHT_DIGITS = 6
_SMALL_KEY_COUNT = 1000


@dataclass(frozen=True)
class TargetEncodedFeature:
    """A categorical feature to target-encode.

    Attributes:
        name: Name of the feature, also used to name its encoding table.
        key: SQL expression for the key, or for an array of keys if `several` is set.
        prior: Smoothing pseudocount, which shrinks keys with few observations toward the global mean.
        several: Whether the feature is multi-valued. The key with the largest absolute encoding is used.
        few_keys: Whether low cardinality is expected. If a row count confirms it, the encoding table is broadcast.
    """

    name: str
    key: str
    prior: int
    several: bool = False
    few_keys: bool = False


@dataclass(frozen=True)
class TargetEncodingModel:
    """A model specification. Input rows need a unique `id` and, for training, an `outcome` label.

    If `binary` is set, labels are 0 or 1 and predictions are probabilities.
    """

    name: str
    signals: Sequence[TargetEncodedFeature]
    binary: bool = False

    def train(self, df: DataFrame, draft: Snapshot) -> Snapshot:
        """Fit the model on `df` and commit it as the next version of the store."""
        count, mean, label_range = df.selectExpr(
            "count(*)",
            f"round(coalesce(avg(outcome), 0D), {_WEIGHT_DIGITS})",
            "max(outcome) - min(outcome)",
        ).first()
        centered_df = df.withColumn("residual", col("outcome") - mean)
        draft = draft.write(
            {
                self._table(feature): _aggregate_residuals(centered_df, feature)
                for feature in self.signals
            }
        )

        params = {"examples": count, "mean": mean}
        if label_range:
            params |= self._fit(
                self._with_features(centered_df, draft, leave_own_out=True)
            )
        return draft.commit({self.name: params})

    def predict(self, df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Add a `prediction` column using the persisted model. Unseen keys fall back to the global mean."""
        params = snapshot.properties[self.name]
        if "weights" not in params:
            return df.withColumn("prediction", lit(params["mean"]))
        terms = (f"{weight!r}D * {name}" for name, weight in params["weights"].items())
        linear_expr = " + ".join([f"{params['intercept']!r}D", *terms])
        prediction_expr = (
            f"1 / (1 + exp(-({linear_expr})))" if self.binary else linear_expr
        )
        features_df = self._with_features(df, snapshot, leave_own_out=False)
        return features_df.selectExpr(*df.columns, f"{prediction_expr} AS prediction")

    def training_mean(self, snapshot: Snapshot) -> float:
        return snapshot.properties[self.name]["mean"]

    def _table(self, feature: TargetEncodedFeature) -> str:
        return f"{self.name}_{feature.name}"

    def _with_features(
        self, df: DataFrame, snapshot: Snapshot, leave_own_out: bool
    ) -> DataFrame:
        """Add one encoded column per feature. Training uses leave-one-out encoding to limit target leakage."""
        excluded_total, excluded_count = ("residual", 1) if leave_own_out else (0, 0)
        features_df = df
        for feature in self.signals:
            stats_df = snapshot.table(self._table(feature))
            if feature.few_keys and stats_df.count() <= _SMALL_KEY_COUNT:
                stats_df = broadcast(stats_df)
            effect_expr = f"coalesce((total - {excluded_total}) / (count - {excluded_count} + {feature.prior}), 0)"
            if feature.several:
                exploded_df = df.selectExpr(
                    "*", f"explode_outer({feature.key}) AS key"
                ).join(stats_df, "key", "left")
                max_effect = expr(
                    f"max(struct(abs({effect_expr}), {effect_expr} AS effect)).effect AS {feature.name}"
                )
                features_df = features_df.join(
                    exploded_df.groupBy("id").agg(max_effect), "id"
                )
            else:
                joined_df = features_df.selectExpr("*", f"{feature.key} AS key").join(
                    stats_df, "key", "left"
                )
                features_df = joined_df.selectExpr(
                    *features_df.columns, f"{effect_expr} AS {feature.name}"
                )
        return features_df

    def _fit(self, features_df: DataFrame) -> dict[str, object]:
        feature_cols = [feature.name for feature in self.signals]
        if self.binary:
            # Logistic regression takes several passes, so bin and pre-aggregate the examples to bound the input size.
            bin_exprs = (
                f"rint({name} * {_GRID_STEPS}) / {_GRID_STEPS} AS {name}"
                for name in feature_cols
            )
            bins = features_df.groupBy(*exprs(*bin_exprs))
            family = "binomial"
            train_df = checkpoint(
                bins.agg(*exprs("avg(outcome) AS outcome", "count(*) AS weight"))
            )
        else:
            family = "gaussian"
            train_df = features_df.selectExpr(*feature_cols, "outcome", "1 AS weight")
        regression = GeneralizedLinearRegression(
            family=family,
            labelCol="outcome",
            weightCol="weight",
            regParam=_RIDGE,
            tol=_TOLERANCE,
        )
        model = regression.fit(
            VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
                train_df
            )
        )
        weights = (
            round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients
        )
        return {
            "intercept": round(model.intercept, _WEIGHT_DIGITS),
            "weights": dict(zip(feature_cols, weights)),
        }


def _aggregate_residuals(
    centered_df: DataFrame, feature: TargetEncodedFeature
) -> DataFrame:
    key_expr = f"explode({feature.key})" if feature.several else feature.key
    keyed_df = centered_df.selectExpr(f"{key_expr} AS key", "residual").where(
        "key IS NOT NULL"
    )
    return keyed_df.groupBy("key").agg(
        *exprs("sum(residual) AS total", "count(*) AS count")
    )
