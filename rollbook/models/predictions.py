"""Prediction jobs for dropout risk, final grades and course sizes.

Each job trains on the rows before a cutoff date, persists the model, and scores the remaining rows
with the persisted copy. Holdout labels are used only for evaluation, and the resulting metrics are
stored with the predictions as the property `<model name>_quality`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollbook.functions.measures import POINTS, grade_points
from rollbook.model import Database
from rollbook.models.quality import Metrics, area_under_curve, rmse_with_baseline
from rollbook.models.track_record import TargetEncodedFeature, TargetEncodingModel
from rollbook.operators.reports import count_per_course
from rollbook.plans.lineage import scratch_tables
from rollbook.sources.store import Store

logger = logging.getLogger(__name__)

# Lead time from enrollment to course start in weekly buckets, with an overflow bucket past five weeks on each side.
_WEEKS_AHEAD = "width_bucket(datediff(start_date, enrollment_date), -35, 35, 10)"
_TITLE_WORDS = r"array_distinct(regexp_extract_all(lower(title), r'\p{L}+', 0))"

DROPOUT_MODEL = TargetEncodingModel(
    "dropout",
    (
        TargetEncodedFeature("by_level", "level", prior=20, few_keys=True),
        TargetEncodedFeature("by_lead_time", _WEEKS_AHEAD, prior=50, few_keys=True),
        TargetEncodedFeature("by_teacher", "teacher_id", prior=50),
        TargetEncodedFeature("by_course", "course_id", prior=50),
        TargetEncodedFeature("by_student", "student_id", prior=5),
    ),
    binary=True,
)

GRADE_MODEL = TargetEncodingModel(
    "final_grade",
    (
        TargetEncodedFeature("by_level", "level", prior=20, few_keys=True),
        TargetEncodedFeature("by_lead_time", _WEEKS_AHEAD, prior=50, few_keys=True),
        TargetEncodedFeature("by_teacher", "teacher_id", prior=20),
        TargetEncodedFeature("by_student", "student_id", prior=2),
    ),
)

COURSE_SIZE_MODEL = TargetEncodingModel(
    "course_size",
    (
        TargetEncodedFeature("by_level", "level", prior=5, few_keys=True),
        TargetEncodedFeature("by_teacher", "teacher_id", prior=5),
        TargetEncodedFeature("by_title_word", _TITLE_WORDS, prior=10, several=True),
    ),
)


def predict_dropout(db: Database, cutoff: date, store: Store) -> DataFrame:
    """Predict the dropout `risk` of each enrollment dated on or after `cutoff`."""
    return _train_and_score(
        DROPOUT_MODEL,
        store,
        examples=_enrollment_examples(db, "IF(status = 'dropped', 1, 0)"),
        is_earlier=col("enrollment_date") < cutoff,
        shown=(
            "id AS enrollment_id",
            "outcome = 1 AS dropped",
            "round(prediction, 6) AS risk",
        ),
        measure=lambda df, _: area_under_curve(df, "dropped", "risk"),
    )


def predict_final_grade(db: Database, cutoff: date, store: Store) -> DataFrame:
    """Predict grade points for each enrollment dated on or after `cutoff`, including ungraded ones."""
    clamped_expr = f"least(greatest(round(prediction, 6), {min(POINTS.values())}), {max(POINTS.values())})"
    return _train_and_score(
        GRADE_MODEL,
        store,
        examples=_enrollment_examples(db, grade_points()),
        is_earlier=col("enrollment_date") < cutoff,
        shown=(
            "id AS enrollment_id",
            "outcome AS actual_points",
            f"{clamped_expr} AS predicted_points",
        ),
        measure=lambda df, mean: rmse_with_baseline(
            df, "actual_points", "predicted_points", mean
        ),
    )


def forecast_course_enrollments(
    db: Database, cutoff: date, today: date, store: Store
) -> DataFrame:
    """Predict the enrollment count of each course that starts on or after `cutoff`.

    Course sizes span orders of magnitude, so the target is ln(1 + size). The model is evaluated only on
    courses that have started by `today`, since enrollment counts for the others are still incomplete.
    """
    courses_df = db.keyed("course", "id", "title", "level", "teacher_id", "start_date")
    sizes_df = courses_df.join(
        count_per_course(db.enrollment, "size"), "course_id", "left"
    ).fillna({"size": 0})
    predicted_size_expr = "round(greatest(expm1(prediction), 0), 4)"

    def evaluate(df: DataFrame, mean: float) -> Metrics:
        started_df = df.join(
            courses_df.where(col("start_date") <= today), "course_id", "left_semi"
        )
        return rmse_with_baseline(
            started_df,
            "log1p(actual_enrollments)",
            "log1p(predicted_enrollments)",
            mean,
        )

    return _train_and_score(
        COURSE_SIZE_MODEL,
        store,
        examples=sizes_df.selectExpr("*", "log1p(size) AS outcome"),
        is_earlier=col("start_date") < cutoff,
        shown=(
            "course_id",
            "size AS actual_enrollments",
            f"{predicted_size_expr} AS predicted_enrollments",
        ),
        measure=evaluate,
    )


def _enrollment_examples(db: Database, label_expr: str) -> DataFrame:
    """Return the features available at enrollment time, with the SQL `label_expr` as `outcome`."""
    df = db.enrollment.selectExpr(
        "id", "student_id", "course_id", "enrollment_date", f"{label_expr} AS outcome"
    )
    return df.join(
        db.keyed("course", "teacher_id", "level", "start_date"), "course_id", "left"
    )


def _train_and_score(
    model: TargetEncodingModel,
    store: Store,
    *,
    examples: DataFrame,
    is_earlier: Column,
    shown: Sequence[str],
    measure: Callable[[DataFrame, float], Metrics],
) -> DataFrame:
    """Train on the examples matching `is_earlier`, then score the holdout set and commit its `shown` columns.

    `measure` receives the scored rows and the mean training label. The examples are scanned once per
    feature, so they are materialized in a scratch table to avoid recomputing their joins.
    """
    table_name = f"{model.name}_predictions"
    with scratch_tables(store.spark) as materialize:
        examples = materialize(examples)
        model_commit = model.train(
            examples.where(is_earlier).where("outcome IS NOT NULL"), store.latest()
        )
        snapshot = store.at(model_commit.version)
        draft = snapshot.write(
            {
                table_name: model.predict(
                    examples.where(~is_earlier), snapshot
                ).selectExpr(*shown)
            }
        )
    metrics = measure(draft.table(table_name), model.training_mean(snapshot))
    logger.info("Held-out quality of the %s model: %s", model.name, metrics)
    return draft.commit({f"{model.name}_quality": metrics}).table(table_name)
