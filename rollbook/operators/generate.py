"""Generate synthetic databases of any size. The same seed and sizes give the same rows on any cluster."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from rollbook.functions.draws import SeededRandom
from rollbook.model import LEVELS, Database, as_table
from rollbook.operators.vocabulary import (
    COURSE_TOPICS,
    FILLER_WORDS,
    FIRST_NAMES,
    LAST_NAMES,
)
from rollbook.plans.ordering import assign_row_numbers

DEFAULT_SEED = 42
# Reference date for generated data, which determines whether a course has finished.
DEFAULT_TODAY = date(2025, 1, 15)

# Distribution parameters for generated data. All ranges are inclusive and sampled uniformly.
EMAIL_DOMAINS = {"teacher": "example.edu", "student": "student.example.com"}
REGISTRATION_DAYS = (date(2021, 1, 1), date(2025, 1, 1))
START_DAYS = (date(2023, 1, 1), date(2025, 12, 31))
DURATION_DAYS = (30, 90)
CREDITS = (3, 5)
COURSES_PER_STUDENT = (1, 4)
ENROLLMENT_OPENS_DAYS_BEFORE_START = 30
ENROLLMENT_CLOSES_DAYS_AFTER_START = 20
STATUS_CHANCES = {
    "finished": {"active": 0.05, "completed": 0.75, "dropped": 0.20},
    "upcoming": {"active": 0.70, "completed": 0.0, "dropped": 0.30},
    "running": {"active": 0.60, "completed": 0.20, "dropped": 0.20},
}
GRADE_CHANCES = {"A": 0.25, "B": 0.30, "C": 0.25, "D": 0.10, "E": 0.05, "F": 0.05}
WORDS_PER_BIO = (7, 17)
WORDS_PER_SENTENCE = (4, 9)
SENTENCES_PER_DESCRIPTION = (1, 5)


@dataclass(frozen=True)
class Sizes:
    """Row counts to generate. The enrollment count depends on the number of students."""

    teachers: int = 40
    students: int = 1500
    courses: int = 120


def generate_database(
    spark: SparkSession,
    sizes: Sizes,
    seed: int = DEFAULT_SEED,
    today: date = DEFAULT_TODAY,
) -> Database:
    """Generate four tables that satisfy all constraints, with ids starting at 1."""
    student = generate_students(spark, sizes.students, seed)
    course = generate_courses(spark, sizes.courses, sizes.teachers, seed)
    return Database.of(
        teacher=generate_teachers(spark, sizes.teachers, seed),
        student=student,
        course=course,
        enrollment=generate_enrollments(student, course, seed, today),
    )


def generate_teachers(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate teachers with random names, unique emails and a one-sentence bio."""
    bio = _random_sentence_sql(SeededRandom(seed, "'teacher', id"), *WORDS_PER_BIO)
    return _generate_people(spark, "teacher", count, seed).selectExpr(
        "*", f"{bio} AS bio"
    )


def generate_students(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate students with random names, unique emails and a registration date."""
    registration_date = SeededRandom(seed, "'student', id").day(
        "registration", *REGISTRATION_DAYS
    )
    return _generate_people(spark, "student", count, seed).selectExpr(
        "*", f"{registration_date} AS registration_date"
    )


def generate_courses(
    spark: SparkSession, count: int, teachers: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate courses with start and end dates and teacher ids from 1 to `teachers`."""
    if count > 0 and teachers < 1:
        raise ValueError("Courses need at least one teacher")
    rng = SeededRandom(seed, "'course', id")
    sentence_numbers = (
        f"sequence(1, {rng.between('sentences', *SENTENCES_PER_DESCRIPTION)})"
    )
    sentence = _random_sentence_sql(rng.within("sentence_no"), *WORDS_PER_SENTENCE)
    start_date = rng.day("start", *START_DAYS)
    return spark.range(1, count + 1).selectExpr(
        "id",
        f"concat({rng.choice('topic', COURSE_TOPICS)}, ' #', id) AS title",
        f"array_join(transform({sentence_numbers}, sentence_no -> {sentence}), ' ') AS description",
        f"{rng.choice('level', LEVELS)} AS level",
        f"{rng.between('credits', *CREDITS)} AS credits",
        f"{start_date} AS start_date",
        f"date_add({start_date}, {rng.between('duration', *DURATION_DAYS)}) AS end_date",
        f"1 + {rng.below('teacher', teachers)} AS teacher_id",
    )


def generate_enrollments(
    student: DataFrame,
    course: DataFrame,
    seed: int = DEFAULT_SEED,
    today: date = DEFAULT_TODAY,
    courses_per_student: tuple[int, int] = COURSES_PER_STUDENT,
) -> DataFrame:
    """Enroll every student in distinct random courses that have a valid date range.

    The status depends on whether the course is finished, running or upcoming on `today`. An enrollment
    has a grade if and only if it is completed. Sampling course numbers per student and joining on them
    avoids a cross join with the course catalog.
    """
    min_courses, max_courses = courses_per_student
    if not 1 <= min_courses <= max_courses:
        raise ValueError(
            f"Not a range of at least one course per student: {courses_per_student}"
        )
    valid_courses = course.where("end_date >= start_date").selectExpr(
        "id AS course_id", "start_date", "end_date"
    )
    numbered_courses = assign_row_numbers(valid_courses, ["course_id"], "course_no")
    course_numbers = _sample_distinct_numbers_sql(
        SeededRandom(seed, "'choice', id"),
        min_courses,
        max_courses,
        numbered_courses.count(),
    )
    student_courses = student.selectExpr(
        "id AS student_id", f"explode({course_numbers}) AS course_no"
    )
    enrollments = assign_row_numbers(
        student_courses, ["student_id", "course_no"], "id"
    ).join(numbered_courses, "course_no")

    rng = SeededRandom(seed, "'enrollment', student_id, course_id")
    open_date = f"date_sub(start_date, {ENROLLMENT_OPENS_DAYS_BEFORE_START})"
    close_date = (
        f"least(date_add(start_date, {ENROLLMENT_CLOSES_DAYS_AFTER_START}), end_date)"
    )
    day_offset = rng.below("date", f"datediff({close_date}, {open_date}) + 1")
    status_by_phase = {
        phase: expr(rng.weighted("status", weights))
        for phase, weights in STATUS_CHANCES.items()
    }
    status = (
        when(col("end_date") < today, status_by_phase["finished"])
        .when(col("start_date") > today, status_by_phase["upcoming"])
        .otherwise(status_by_phase["running"])
    )
    generated = enrollments.withColumn("status", status).selectExpr(
        "*",
        f"date_add({open_date}, CAST({day_offset} AS int)) AS enrollment_date",
        f"IF(status = 'completed', {rng.weighted('grade', GRADE_CHANCES)}, NULL) AS final_grade",
    )
    return as_table(generated, "enrollment")


def _generate_people(
    spark: SparkSession, table: str, count: int, seed: int
) -> DataFrame:
    rng = SeededRandom(seed, f"'{table}', id")
    people = spark.range(1, count + 1).selectExpr(
        "id",
        f"{rng.choice('first_name', FIRST_NAMES)} AS first_name",
        f"{rng.choice('last_name', LAST_NAMES)} AS last_name",
    )
    return people.selectExpr(
        "*",
        f"lower(concat(first_name, '.', last_name, id, '@{EMAIL_DOMAINS[table]}')) AS email",
    )


def _random_sentence_sql(rng: SeededRandom, min_words: int, max_words: int) -> str:
    """Return SQL for a capitalized sentence of random words that ends in a period."""
    word_numbers = f"sequence(2, {rng.between('words', min_words, max_words)})"
    word = rng.within("word_no").choice("word", FILLER_WORDS)
    first_word = rng.choice("opening", [word.capitalize() for word in FILLER_WORDS])
    return f"concat({first_word}, ' ', array_join(transform({word_numbers}, word_no -> {word}), ' '), '.')"


def _sample_distinct_numbers_sql(
    rng: SeededRandom, min_size: int, max_size: int, total: int
) -> str:
    """Return SQL for an array of `min_size` to `max_size` distinct numbers from 1 to `total`.

    The size is capped at `total`. Uses Floyd's sampling algorithm: for each of the last `sample_size` bounds,
    sample a number up to the bound, using the bound itself on a collision. Subsets of a given size are equally likely.
    """
    if total == 0:
        return "CAST(array() AS array<bigint>)"
    sample_size = f"least({rng.between('count', min_size, max_size)}, {total}L)"
    candidate = f"1 + {rng.within('bound').below('number', 'bound')}"
    merge_fn = f"(taken, bound) -> array_append(taken, IF(array_contains(taken, {candidate}), bound, {candidate}))"
    return f"aggregate(sequence({total}L - {sample_size} + 1, {total}L), CAST(array() AS array<bigint>), {merge_fn})"
