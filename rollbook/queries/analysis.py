"""Analytics and machine learning queries over the school's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import (
    communities,
    course_graph,
    cube,
    duplicates,
    grades,
    overlap,
    summaries,
    timelines,
)
from rollbook.models import predictions, recommendations, segments
from rollbook.queries import presets
from rollbook.sources.parquet import read_table
from rollbook.sources.store import open_database


def teacher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teacher's course count, distinct student count, status counts and mean grade."""
    return summaries.teacher_scorecard(open_database(spark, data_dir))


def overview_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the overview totals for every combination of teacher, level and start month."""
    return cube.overview_cube(open_database(spark, data_dir))


def student_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's credit-weighted grade average and rank within their registration year."""
    return summaries.student_standing(open_database(spark, data_dir))


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct student counts by teacher, level and month."""
    return summaries.approx_distinct_students(open_database(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the time from enrollment to course start, by level and status."""
    return summaries.approx_lead_time_quantiles(open_database(spark, data_dir))


def ongoing_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ongoing courses and their enrollments by day and level."""
    return timelines.ongoing_by_day(open_database(spark, data_dir))


def student_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's peak number of concurrent courses and the date it is first reached."""
    return timelines.student_peak_load(open_database(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolling students by registration month cohort and month offset."""
    return timelines.cohort_retention(open_database(spark, data_dir))


def repeat_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students enrolled more than once in a course, through retakes or duplicate submissions."""
    return duplicates.repeat_enrollments(open_database(spark, data_dir))


def duplicate_student_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group student accounts that are likely duplicates of the same person."""
    return duplicates.duplicate_student_groups(open_database(spark, data_dir))


def search_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending registration to students whose name contains the applicant's name."""
    requests = read_table(spark, data_dir, "registration_request")
    return duplicates.search_registrants(open_database(spark, data_dir), requests)


def courses_taken_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each course, return the top five other courses by number of shared students."""
    return overlap.courses_taken_together(open_database(spark, data_dir))


def course_path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of students' course-to-course transitions."""
    return course_graph.course_path_rank(open_database(spark, data_dir))


def course_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of courses from student enrollment patterns."""
    return communities.course_communities(open_database(spark, data_dir))


def adjusted_course_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's mean grade, adjusted for student ability."""
    return grades.adjusted_course_grades(open_database(spark, data_dir))


def predict_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dropout risk for newer enrollments with a model trained on older ones."""
    db = open_database(spark, data_dir)
    return predictions.predict_dropout(
        db, presets.TRAINING_CUTOFF, presets.create_empty_store(spark)
    )


def predict_final_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict grade points for newer enrollments with a model trained on older ones."""
    db = open_database(spark, data_dir)
    return predictions.predict_final_grade(
        db, presets.TRAINING_CUTOFF, presets.create_empty_store(spark)
    )


def forecast_course_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast enrollment counts for newer courses with a model trained on older ones."""
    db = open_database(spark, data_dir)
    store = presets.create_empty_store(spark)
    return predictions.forecast_course_enrollments(
        db, presets.TRAINING_CUTOFF, presets.TODAY, store
    )


def recommend_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five courses per student, holding out each student's latest course from training."""
    return recommendations.recommend_courses(
        open_database(spark, data_dir), presets.create_empty_store(spark)
    )


def segment_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five segments by enrollment, completion and dropout activity."""
    return segments.segment_students(
        open_database(spark, data_dir), presets.create_empty_store(spark)
    )
