"""Student overlap between courses.

Counting shared students is quadratic in the number of courses per student, which is acceptable up
to `MOST_LISTED_COURSES`. Students above that threshold ("heavy" students, such as a test account
enrolled in every course) use a separate algorithm that gives the same exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.sql import (
    with_optimizer_barrier,
    exprs,
    one_of_ids,
    set_fingerprint,
)
from rollbook.model import Database
from rollbook.plans.frames import union_all
from rollbook.plans.joins import broadcast_if_small, lookup
from rollbook.plans.lineage import checkpoint
from rollbook.plans.ordering import top_n_rows_per_group
from rollbook.plans.skew import (
    deduplicate_rows,
    find_hot_keys,
    estimate_partition_count,
    salt_hot_keys,
    get_shuffle_partitions,
)

MOST_LISTED_COURSES = 200

_TILE_ENTRIES = 2**12
_BATCH_ENTRIES = 2**17
_MOST_SHARED_FIRST = ("-shared_students", "other_course_id")


def courses_taken_together(db: Database, limit: int = 5) -> DataFrame:
    """For each course, return the top `limit` other courses by number of shared students."""
    enrollments = db.enrollment.select("student_id", "course_id")
    return top_overlaps(
        deduplicate_rows(
            enrollments,
            estimate_partition_count(enrollments.sparkSession, enrollments.count()),
        ),
        limit,
    )


def top_overlaps(
    memberships: DataFrame, limit: int, heavy_threshold: int = MOST_LISTED_COURSES
) -> DataFrame:
    """Rank each course's overlapping courses, given distinct rows of `student_id` and `course_id`.

    Returns `course_id`, `position`, `other_course_id`, `shared_students` and `similarity`, the
    Jaccard similarity of the two courses' student sets. Ties go to the lower id.
    """
    memberships = checkpoint(memberships)
    courses_per_student = checkpoint(memberships.groupBy("student_id").count())
    is_heavy = f"count > {heavy_threshold:d}"
    heavy_students = checkpoint(courses_per_student.where(is_heavy))
    pair_count = (
        courses_per_student.where(f"NOT {is_heavy}")
        .selectExpr("coalesce(sum(count * (count + 1) DIV 2), 0)")
        .first()[0]
    )
    partitions = estimate_partition_count(memberships.sparkSession, pair_count)
    hot_courses = find_hot_keys(memberships, "course_id")

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        pairs, salted_keys = salt_hot_keys(
            pairs, "course_id", hot_courses, spread_by="other_course_id"
        )
        repartitioned = pairs.repartition(partitions, *salted_keys).drop("_salt")
        return top_n_rows_per_group(
            repartitioned, "course_id", _MOST_SHARED_FIRST, limit
        )

    if heavy_students.isEmpty():
        overlaps = _symmetrize_pairs(
            _count_shared(memberships, partitions, hot_courses)
        )
    else:
        regular_memberships, heavy_memberships = (
            lookup(memberships, heavy_students, "student_id", how)
            for how in ("left_anti", "left_semi")
        )
        overlaps = _add_heavy_students(
            checkpoint(_count_shared(regular_memberships, partitions, hot_courses)),
            heavy_memberships,
            limit,
            select_top_pairs,
        )

    top_pairs = select_top_pairs(overlaps)
    course_sizes = memberships.groupBy("course_id").agg(expr("count(*) AS audience"))
    other_course_sizes = course_sizes.selectExpr(
        "course_id AS other_course_id", "audience AS other_audience"
    )
    with_sizes = lookup(
        top_pairs.join(course_sizes, "course_id"), other_course_sizes, "other_course_id"
    )
    similarity = (
        "shared_students / (audience + other_audience - shared_students) AS similarity"
    )
    return with_sizes.selectExpr(
        "course_id", "position", "other_course_id", "shared_students", similarity
    )


def _count_shared(
    memberships: DataFrame, partitions: int, hot_courses: Sequence[int]
) -> DataFrame:
    """Count shared students per (`low`, `high`) course pair. The input should exclude heavy students.

    Most pairs occur once, so they are shuffled without pre-aggregation. Only a pair of hot courses can
    be too frequent for one task, so those pairs are aggregated before the shuffle.
    """
    both_hot = " AND ".join(one_of_ids(side, hot_courses) for side in ("low", "high"))
    parts = [
        _course_pairs(memberships, partitions)
        .where(f"NOT ({both_hot})")
        .repartition(partitions, "low", "high"),
        _course_pairs(
            memberships.where(one_of_ids("course_id", hot_courses)), partitions
        ),
    ]
    return union_all(
        part.groupBy("low", "high").agg(expr("count(*) AS shared_students"))
        for part in parts
    )


def _course_pairs(memberships: DataFrame, partitions: int) -> DataFrame:
    by_student = memberships.repartition(partitions, "student_id").groupBy("student_id")
    course_lists = by_student.agg(
        expr("sort_array(collect_list(course_id)) AS courses")
    )
    return course_lists.selectExpr(
        "courses", "posexplode(courses) AS (index, high)"
    ).selectExpr("high", "explode(slice(courses, 1, index)) AS low")


def _add_heavy_students(
    regular_counts: DataFrame,
    heavy_memberships: DataFrame,
    limit: int,
    select_top_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add heavy students to the count of every pair that could rank in a course's top `limit`.

    Courses with the same heavy students form a group (`kind`), identified by its lowest course id, and
    heavy students are counted between groups instead of courses. The regular-student count at rank `limit`
    is a course's cutoff (`bar`); pairs that cannot reach it even with all their heavy students are pruned.
    """
    fingerprint_expr = f"{set_fingerprint('student_id')} AS audience"
    fingerprints = heavy_memberships.groupBy("course_id").agg(
        *exprs(fingerprint_expr, "count(*) AS size")
    )
    with_group_ids = lookup(
        fingerprints,
        fingerprints.groupBy("audience").agg(expr("min(course_id) AS kind")),
        "audience",
    )
    top_regular_pairs = checkpoint(select_top_pairs(_symmetrize_pairs(regular_counts)))
    cutoffs = top_regular_pairs.where(f"position = {limit:d}").selectExpr(
        "course_id", "shared_students AS bar"
    )
    course_groups = checkpoint(
        with_group_ids.join(cutoffs, "course_id", "left")
        .drop("audience")
        .fillna({"bar": 0})
    )
    group_students = checkpoint(
        heavy_memberships.join(
            course_groups.where("course_id = kind"), "course_id"
        ).select("student_id", "kind")
    )

    # A pair with no regular students qualifies only if it ranks on heavy students alone, and ties within a
    # group go to the lowest ids. Keep one more than the limit, since a course may be paired with itself.
    top_n = limit + 1
    top_groups = _top_overlapping_groups(
        group_students,
        course_groups.where("size >= bar").select("kind").distinct(),
        top_n,
    )
    other_groups = course_groups.selectExpr(
        "course_id AS other_course_id", "kind AS other_kind"
    )
    lowest_ids = top_n_rows_per_group(
        other_groups, "other_kind", ["other_course_id"], top_n, "id_place"
    )
    top_courses = top_n_rows_per_group(
        lookup(top_groups, lowest_ids, "other_kind"), "kind", _MOST_SHARED_FIRST, top_n
    )
    heavy_only_pairs = lookup(course_groups, top_courses, "kind").where(
        "course_id <> other_course_id"
    )

    pairs = union_all(
        [
            top_regular_pairs,
            _symmetrize_pairs(
                _add_heavy_counts(regular_counts, course_groups, group_students)
            ),
            heavy_only_pairs,
        ]
    )
    return pairs.groupBy("course_id", "other_course_id").agg(
        expr("max(shared_students) AS shared_students")
    )


def _add_heavy_counts(
    regular_counts: DataFrame, course_groups: DataFrame, group_students: DataFrame
) -> DataFrame:
    """Add heavy-student counts to the regular pairs that could reach a cutoff, joining the smaller group first."""
    sides = (
        course_groups.selectExpr(
            f"course_id AS {side}", f"struct(size, kind, bar) AS at_{side}"
        )
        for side in ("low", "high")
    )
    candidates = checkpoint(
        regular_counts.join(next(sides), "low")
        .join(next(sides), "high")
        .where(
            "shared_students + least(at_low.size, at_high.size) >= least(at_low.bar, at_high.bar)"
        )
        .selectExpr(
            *regular_counts.columns,
            "least(at_low, at_high).kind AS kind",
            "greatest(at_low, at_high).kind AS other",
        )
    )
    group_students = broadcast_if_small(group_students)
    # Use a fixed partition count: there are few pairs, but each fans out to all students in its group.
    group_pairs = candidates.select("kind", "other").repartition(
        get_shuffle_partitions(group_students.sparkSession), "kind", "other"
    )
    shared_students = (
        group_pairs.distinct()
        .join(group_students, "kind")
        .join(group_students.toDF("student_id", "other"), ["student_id", "other"])
    )
    with_heavy_counts = lookup(
        candidates, shared_students.groupBy("kind", "other").count(), ["kind", "other"]
    )
    return with_heavy_counts.selectExpr(
        "low", "high", "shared_students + count AS shared_students"
    )


def _top_overlapping_groups(
    group_students: DataFrame, target_groups: DataFrame, top_n: int
) -> DataFrame:
    """For each group in `target_groups`, return the `top_n` groups by number of shared heavy students.

    Each group collects its students' group lists into one sorted array and counts run lengths, which avoids
    shuffling a row per pair. Lists that do not fit in one row are counted in batches and then summed.
    """
    with_group_counts = checkpoint(
        lookup(
            group_students, group_students.groupBy("student_id").count(), "student_id"
        )
    )
    tile_expr = f"pmod(xxhash64(kind), ceil(count / {_TILE_ENTRIES})) AS tile"
    group_lists = with_group_counts.groupBy("student_id", expr(tile_expr)).agg(
        expr("collect_list(kind) AS others")
    )
    target_students = lookup(with_group_counts, target_groups, "kind", "left_semi")
    batch_counts = target_students.groupBy("kind").agg(
        expr(f"ceil(sum(count) / {_BATCH_ENTRIES}) AS batches")
    )
    target_lists = lookup(target_students, batch_counts, "kind").join(
        group_lists, "student_id"
    )

    # Use a fixed partition count, because the cost depends on array size rather than row count.
    batched = target_lists.selectExpr(
        "kind",
        "batches",
        "pmod(xxhash64(student_id, tile), batches) AS batch",
        "others",
    )
    batched = batched.repartition(
        get_shuffle_partitions(group_students.sparkSession), "kind", "batch"
    )
    sorted_groups = expr("sort_array(flatten(collect_list(others))) AS seen")
    batch_arrays = batched.groupBy("kind", "batch", "batches").agg(sorted_groups)
    run_ends = "filter(sequence(1, size(seen)), place -> seen[place - 1] IS DISTINCT FROM get(seen, place))"
    run_lengths = (
        "transform(ends, (place, index) -> place - coalesce(get(ends, index - 1), 0))"
    )
    min_run_length = (
        f"IF(batches > 1, 0, sort_array(runs)[greatest(size(runs) - {top_n:d}, 0)])"
    )
    for name, expression in {
        "ends": run_ends,
        "runs": run_lengths,
        "least_kept": min_run_length,
    }.items():
        batch_arrays = batch_arrays.selectExpr(
            "*", f"{with_optimizer_barrier(expression)} AS {name}"
        )
    partial_counts = batch_arrays.selectExpr(
        "*", "posexplode(runs) AS (index, run)"
    ).where("run >= least_kept")
    by_group_pair = partial_counts.groupBy(
        "kind", expr("seen[ends[index] - 1] AS other_kind")
    )
    overlaps = by_group_pair.agg(expr("sum(run) AS shared_students"))
    return top_n_rows_per_group(
        overlaps, "kind", ["-shared_students", "other_kind"], top_n, "kind_place"
    )


def _symmetrize_pairs(pair_counts: DataFrame) -> DataFrame:
    """Expand each (`low`, `high`) pair into two rows, one per direction."""
    exploded = pair_counts.selectExpr("*", "explode(array(low, high)) AS course_id")
    return exploded.selectExpr(
        "course_id",
        "IF(course_id = low, high, low) AS other_course_id",
        "shared_students",
    )
