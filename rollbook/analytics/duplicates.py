"""Duplicate detection for enrollments, accounts and applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.measures import zero_if_missing
from rollbook.functions.sql import exprs
from rollbook.functions.text import FULL_NAME, fold_case
from rollbook.model import Database
from rollbook.plans.components import connected_components
from rollbook.plans.joins import lookup


def repeat_enrollments(db: Database) -> DataFrame:
    """Return each student-course pair with more than one enrollment.

    `same_day_repeats` counts likely duplicate submissions; the other attempts are retakes.
    """
    keys = ["student_id", "course_id"]
    duplicate_keys = db.enrollment.groupBy(*keys).count().where("count > 1")
    latest = "max(struct(enrollment_date, id, status, final_grade))"
    measures = (
        "count(*) AS attempts",
        "count(*) - count(DISTINCT enrollment_date) AS same_day_repeats",
        "min(enrollment_date) AS first_date",
        "max(enrollment_date) AS last_date",
        f"{latest}.status AS latest_status",
        f"{latest}.final_grade AS latest_grade",
    )
    return (
        lookup(db.enrollment, duplicate_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(*exprs(*measures))
    )


def find_duplicate_accounts(db: Database) -> DataFrame:
    """Return the `id` of every duplicate account, with its canonical account as `kept_id`.

    Accounts match on email, or on first name, last name and registration date, ignoring case and
    surrounding spaces. Each connected component is one person, and its lowest id is canonical.
    """
    accounts = db.student.selectExpr(
        "id",
        *(
            f"lower(trim({column})) AS {column}"
            for column in ("email", "first_name", "last_name")
        ),
        "registration_date",
    )

    def build_edges(*keys: str) -> DataFrame:
        """Link each account to the lowest id with the same keys: one edge per account, not one per pair."""
        duplicate_keys = (
            accounts.groupBy(*keys)
            .agg(*exprs("min(id) AS b", "count(*) AS holders"))
            .where("holders > 1")
        )
        return lookup(accounts, duplicate_keys, list(keys)).selectExpr("id AS a", "b")

    components = connected_components(
        build_edges("email").union(
            build_edges("first_name", "last_name", "registration_date")
        )
    )
    return components.toDF("id", "kept_id")


def duplicate_student_groups(db: Database) -> DataFrame:
    """Group accounts that likely belong to one person; see `find_duplicate_accounts`. `group_id` is the lowest id."""
    duplicates = find_duplicate_accounts(db).toDF("id", "group_id")
    sizes = duplicates.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    grouped = lookup(duplicates, sizes, "group_id").unionByName(
        sizes.selectExpr("*", "group_id AS id")
    )
    all_students = db.student.select("id").join(grouped, "id", "left")
    return all_students.selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def search_registrants(db: Database, requests: DataFrame) -> DataFrame:
    """For each registration, count the students whose full name contains the applicant's, ignoring case.

    `first_match_id` is the lowest matching id. Requests missing a first or last name are excluded.
    """
    applicants = (
        requests.where("first_name <> '' AND last_name <> ''")
        .selectExpr("request_id", f"{fold_case(FULL_NAME)} AS term")
        .distinct()
    )
    names = db.student.groupBy(expr(f"{fold_case(FULL_NAME)} AS name")).agg(
        *exprs("count(*) AS students", "min(id) AS first_id")
    )
    matches = (
        _join_on_substring(names, applicants.select("term").distinct())
        .select("term", "first_id", "students")
        .distinct()
        .groupBy("term")
        .agg(*exprs("sum(students) AS match_count", "min(first_id) AS first_match_id"))
    )
    applicant_matches = lookup(applicants, matches, "term", "left")
    return applicant_matches.selectExpr(
        "request_id", *zero_if_missing("match_count"), "first_match_id"
    )


def _join_on_substring(names: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per occurrence of a `term` in a name, using only equi-joins.

    Every term contains a space, so at any match the substring up to the name's next space equals the
    term's first word. Joining on that word gives a few candidate lengths for each offset, and the
    substring of each length is then looked up in `terms`.
    """
    term_lengths = terms.selectExpr(
        "substring_index(term, ' ', 1) AS word", "length(term) AS size"
    ).distinct()
    last_space = "length(name) - length(substring_index(name, ' ', -1))"
    offsets = names.selectExpr(
        "*", f"explode(sequence(1, {last_space})) AS start"
    ).selectExpr("*", "substring_index(substr(name, start), ' ', 1) AS word")
    candidates = lookup(offsets, term_lengths, "word").where(
        "start + size <= length(name) + 1"
    )
    return lookup(
        candidates.selectExpr("*", "substr(name, start, size) AS term"),
        terms,
        "term",
        "left_semi",
    )
