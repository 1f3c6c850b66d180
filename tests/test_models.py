"""Test that each model outperforms a baseline on held-out data without label leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from rollbook import read_database
from rollbook.models import predictions, recommendations, segments
from tests.helpers import TODAY, database, connect_duckdb, collect_tuples, values

CUTOFF = date(2024, 7, 1)


@pytest.fixture(scope="module")
def db(spark, medium_dir):
    return read_database(spark, medium_dir)


@pytest.fixture(scope="module")
def sql(medium_dir):
    return lambda statement: connect_duckdb(medium_dir).sql(statement).fetchall()


@pytest.fixture(scope="module")
def other_outcomes(db):
    """Return the database with every enrollment on or after the cutoff marked as dropped with grade F."""
    is_holdout = col("enrollment_date") >= CUTOFF
    label_overrides = {"status": "dropped", "final_grade": "F"}
    updates = {
        column: when(is_holdout, value).otherwise(col(column))
        for column, value in label_overrides.items()
    }
    return db.replace(enrollment=db.enrollment.withColumns(updates))


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_dropped_enrollments_get_higher_risk_scores(db, other_outcomes, sql, store):
    risks = predictions.predict_dropout(db, CUTOFF, store).toPandas()
    num_pos = risks.dropped.sum()
    num_neg = (~risks.dropped).sum()
    auc = (risks.risk.rank()[risks.dropped].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )

    assert [(len(risks),)] == sql(
        "SELECT count(*) FROM enrollment WHERE enrollment_date >= '2024-07-01'"
    )
    assert risks.risk.between(0, 1).all() and auc >= 0.6
    assert store.latest().properties["dropout_quality"]["auc"] == pytest.approx(
        auc, abs=1e-3
    )
    rerun_df = predictions.predict_dropout(other_outcomes, CUTOFF, store)
    assert dict(collect_tuples(rerun_df, "enrollment_id", "risk")) == dict(
        zip(risks.enrollment_id, risks.risk)
    )


def test_grade_predictions_outperform_mean_baseline(db, other_outcomes, sql, store):
    grades = predictions.predict_final_grade(db, CUTOFF, store).toPandas()
    graded = grades.dropna()
    [(mean,)] = sql(
        "SELECT avg(instr('FEDCBA', final_grade) - 1) FROM enrollment WHERE enrollment_date < '2024-07-01'"
    )
    model_rmse = rmse(graded.actual_points - graded.predicted_points)
    baseline_rmse = rmse(graded.actual_points - mean)

    assert (
        grades.predicted_points.between(0, 5).all()
        and model_rmse <= 0.95 * baseline_rmse
    )
    metrics = store.latest().properties["final_grade_quality"]
    assert metrics == pytest.approx(
        {"rows": len(graded), "rmse": model_rmse, "constant_rmse": baseline_rmse}
    )
    rerun_df = predictions.predict_final_grade(other_outcomes, CUTOFF, store)
    assert dict(collect_tuples(rerun_df.drop("actual_points"))) == dict(
        zip(grades.enrollment_id, grades.predicted_points)
    )


def test_enrollment_forecast_outperforms_mean_baseline(db, sql, store):
    forecast_df = predictions.forecast_course_enrollments(db, CUTOFF, TODAY, store)
    sizes = forecast_df.toPandas().set_index("course_id")
    started_courses = sizes.loc[
        [
            row[0]
            for row in sql(
                "SELECT id FROM course WHERE start_date BETWEEN '2024-07-01' AND '2025-01-15'"
            )
        ]
    ]
    [(mean,)] = sql("""
        SELECT avg(ln(1 + (SELECT count(*) FROM enrollment WHERE course_id = course.id)))
        FROM course WHERE start_date < '2024-07-01'""")
    log_actual = np.log1p(started_courses.actual_enrollments)
    model_rmse = rmse(log_actual - np.log1p(started_courses.predicted_enrollments))

    assert (sizes.predicted_enrollments >= 0).all() and model_rmse <= 0.98 * rmse(
        log_actual - mean
    )
    assert store.latest().properties["course_size_quality"]["rmse"] == pytest.approx(
        model_rmse
    )
    unlabeled_db = db.replace(
        enrollment=db.enrollment.join(forecast_df, "course_id", "left_anti")
    )
    rerun_df = predictions.forecast_course_enrollments(
        unlabeled_db, CUTOFF, TODAY, store
    )
    assert (
        dict(collect_tuples(rerun_df, "course_id", "predicted_enrollments"))
        == sizes.predicted_enrollments.to_dict()
    )


def test_scores_enrollments_with_unknown_or_undated_courses(awkward, awkward_db, store):
    risks = dict(
        collect_tuples(
            predictions.predict_dropout(awkward_db, CUTOFF, store),
            "enrollment_id",
            "risk",
        )
    )
    assert set(risks) == {
        row["id"] for row in awkward["enrollment"] if row["enrollment_date"] >= CUTOFF
    }
    assert all(0 <= risk <= 1 for risk in risks.values())


@pytest.mark.parametrize("earlier", ["", "B", "AF"])
def test_predicts_with_little_or_no_training_data(spark, store, earlier):
    enrollment = [
        {"final_grade": grade, "status": "dropped" if grade == "F" else "active"}
        for grade in earlier
    ]
    db = database(spark, enrollment=[*enrollment, {"enrollment_date": TODAY}])
    assert (
        0
        <= predictions.predict_final_grade(db, CUTOFF, store).first().predicted_points
        <= 5
    )
    assert 0 <= predictions.predict_dropout(db, CUTOFF, store).first().risk <= 1


def test_recommendation_hit_rate_exceeds_popularity_baseline(db, sql, store):
    histories = dict(sql("""
        SELECT student_id, list(course_id ORDER BY since, course_id)
        FROM (SELECT student_id, course_id, min(enrollment_date) AS since FROM enrollment GROUP BY ALL)
        GROUP BY ALL"""))
    held_out = {
        student_id: courses.pop()
        for student_id, courses in histories.items()
        if len(courses) > 1
    }
    sizes = Counter(
        course_id for courses in histories.values() for course_id in courses
    )
    top_courses = sorted(sizes, key=lambda course_id: (-sizes[course_id], course_id))[
        :60
    ]

    recommended = defaultdict(dict)
    for student_id, position, course_id, score in sorted(
        collect_tuples(recommendations.recommend_courses(db, store))
    ):
        assert position == len(
            recommended[student_id]
        ) + 1 and course_id not in histories.get(student_id, [])
        assert all(
            score <= previous_score
            for previous_score in recommended[student_id].values()
        )
        recommended[student_id][course_id] = score

    assert len(recommended) == db.student.count() and {
        len(courses) for courses in recommended.values()
    } == {5}
    hits = sum(
        course_id in recommended[student_id]
        for student_id, course_id in held_out.items()
    )
    baseline_hits = sum(
        course in [c for c in top_courses if c not in histories[student]][:5]
        for student, course in held_out.items()
    )
    assert hits > 2 * baseline_hits
    metrics = store.latest().properties[recommendations.QUALITY]
    assert metrics == {"held_out": len(held_out), "hit_rate": hits / len(held_out)}


def test_recommends_remaining_courses_when_student_has_taken_almost_all(
    strained_spark, store
):
    enrollment = [{"course_id": course_id} for course_id in range(3, 41)]
    db = database(
        strained_spark, student=[{}, {}], course=[{}] * 40, enrollment=enrollment
    )
    recommended = collect_tuples(
        recommendations.recommend_courses(db, store, hold_out=False),
        "student_id",
        "course_id",
    )
    assert sorted(recommended) == [
        (1, 1),
        (1, 2),
        (2, 3),
        (2, 4),
        (2, 5),
        (2, 6),
        (2, 7),
    ]


def test_recommendations_use_full_history_and_skip_successors_already_taken(
    spark, store, monkeypatch
):
    monkeypatch.setattr(recommendations, "_CARRIED_RANKS", 3)
    histories = [[1, 2, 3, 4], [1, 9], [1, 9], [4, 3], [4, 3], [4, 8], *[[7]] * 9]
    enrollment = [
        {
            "student_id": student_id,
            "course_id": course_id,
            "enrollment_date": date(2024, month, 1),
        }
        for student_id, history in enumerate(histories, 1)
        for month, course_id in enumerate(history, 1)
    ]
    db = database(
        spark, student=[{}] * len(histories), course=[{}] * 9, enrollment=enrollment
    )
    model = recommendations.SuccessorModel(successors=1)
    recommended_df = recommendations.recommend_courses(
        db, store, hold_out=False, model=model
    ).where("student_id = 1")
    assert values(recommended_df.orderBy("position"), "course_id") == [8, 9, 7, 5, 6]


def test_segments_have_low_inertia_and_are_stored_with_sizes(db, store):
    students = segments.segment_students(db, store).toPandas()
    features = students[["enrollments", "completed_share", "dropped_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(students.segment).mean()
    distances = np.square(scaled.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[np.arange(len(students)), students.segment].sum()
        <= 0.45 * np.square(scaled.to_numpy()).sum()
    )
    assert np.mean(distances.argmin(axis=1) == students.segment) >= 0.95
    stored_sizes = collect_tuples(
        store.latest().table(segments.PROFILES), "segment", "students"
    )
    assert dict(stored_sizes) == students.segment.value_counts().to_dict()


def test_students_with_identical_features_form_one_segment(spark, store):
    db = database(
        spark, enrollment=[{"student_id": student_id} for student_id in range(9)]
    )
    assert values(segments.segment_students(db, store), "segment") == [0] * 9
