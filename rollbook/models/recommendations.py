"""Course recommendations based on the enrollment sequences of other students."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.sql import exprs, id_list
from rollbook.model import Database
from rollbook.operators.reports import count_per_course
from rollbook.plans.frames import union_all
from rollbook.plans.joins import hint_hash_join, lookup
from rollbook.plans.lineage import checkpoint
from rollbook.plans.ordering import (
    SkewAwareWindow,
    top_n_rows_per_group,
    assign_row_numbers,
)
from rollbook.plans.skew import (
    find_hot_keys,
    estimate_partition_count,
    salt_hot_keys,
    split_off_hot,
)
from rollbook.sources.store import Store

logger = logging.getLogger(__name__)

SUGGESTIONS = "course_suggestions"
QUALITY = "course_suggestions_quality"

# Scores are summed as fixed-point integers (millionths) so the result is independent of summation order.
_SCORE_UNIT = 1_000_000
# Number of most popular courses inlined in the query plan. Only students who need ranks beyond this require a join.
_CARRIED_RANKS = 1000
# Maximum courses per candidate array. Shuffling arrays is far cheaper than shuffling one row per candidate.
_LISTED_OFFERS = 16
# Long histories are split into chunks of this many courses so they can be processed by separate tasks.
_STRETCH = 1000


@dataclass(frozen=True)
class SuccessorModel:
    """Hyperparameters for recommending a course's successors: courses taken within `steps_ahead` steps after it.

    Each course in a student's history contributes its most frequent `successors` as candidates, with
    `decay` times the weight of the next course. The latest course also contributes one extra successor
    per course in the history, so filtering out courses already taken does not exhaust its candidates.
    `prior_students` is a smoothing term added to each course's student count to down-weight small courses.
    """

    steps_ahead: int = 3
    successors: int = 8
    decay: float = 0.5
    prior_students: int = 5


def recommend_courses(
    db: Database,
    store: Store,
    limit: int = 5,
    hold_out: bool = True,
    model: SuccessorModel = SuccessorModel(),
) -> DataFrame:
    """Store and return the top `limit` course recommendations for each student, ranked best first.

    With `hold_out`, the latest course of each student with multiple courses is excluded from training,
    and the hit rate on those held-out courses is stored as the quality metric.
    """
    hot_students = find_hot_keys(db.enrollment, "student_id")
    train_size_expr = "greatest(courses - 1, 1)" if hold_out else "courses"
    history = _course_history(db, hot_students).selectExpr(
        "*", f"{train_size_expr} - place AS steps_since"
    )
    train_df = history.where("steps_since >= 0")
    holdout_df = history.where("steps_since < 0")

    course_counts = db.keyed("course").join(
        count_per_course(train_df, "students"), "course_id", "left"
    )
    courses = assign_row_numbers(
        course_counts, ["-coalesce(students, 0)", "course_id"], "popularity_rank"
    )
    longest = train_df.selectExpr("coalesce(max(place), 0)").first()[0]
    ranking = courses.select("popularity_rank", "course_id")
    top_ids = [
        course_id
        for _, course_id in sorted(
            ranking.where(f"popularity_rank <= {_CARRIED_RANKS}").collect()
        )
    ]
    popular = _popular_candidates(db, train_df, courses, longest, limit)
    already_taken = train_df.selectExpr(
        "student_id", "array(course_id) AS offered", "true AS taken"
    )
    candidates = union_all(
        [
            _successor_candidates(train_df, courses, longest, model),
            popular,
            already_taken,
        ]
    )
    estimated_rows = (
        db.enrollment.count() * model.successors + db.student.count() * limit
    )
    splits = split_off_hot(
        candidates,
        "student_id",
        hot_students,
        estimate_partition_count(candidates.sparkSession, estimated_rows),
    )
    recommendations = union_all(
        _rank_candidates(_explode_candidates(split, top_ids, model), limit)
        for split in splits
    )
    draft = store.latest().write({SUGGESTIONS: recommendations})

    eval_df = holdout_df.join(
        draft.table(SUGGESTIONS), ["student_id", "course_id"], "left"
    )
    metrics = eval_df.selectExpr(
        "count(*) AS held_out", "try_divide(count(position), count(*)) AS hit_rate"
    ).first()
    logger.info("Held-out quality of the course suggestions: %s", metrics.asDict())
    return draft.commit({QUALITY: metrics.asDict()}).table(SUGGESTIONS)


def _course_history(db: Database, hot_students: Sequence[int]) -> DataFrame:
    """Return each student's distinct courses with their chronological position (`place`) and count (`courses`)."""
    enrollment, student_keys = salt_hot_keys(
        db.enrollment, "student_id", hot_students, spread_by="course_id"
    )
    pairs = (
        enrollment.repartition(
            estimate_partition_count(enrollment.sparkSession, enrollment.count()),
            *student_keys,
        )
        .groupBy(*student_keys, "course_id")
        .agg(expr("min(enrollment_date) AS since"))
        .drop("_salt")
        .join(hint_hash_join(db.keyed("course")), "course_id")
        .join(db.keyed("student"), "student_id")
    )
    window = SkewAwareWindow.of(
        pairs, "student_id", ["since", "course_id"], hot_students
    )
    return checkpoint(
        window.with_position("place").with_size("courses").rows().drop("since")
    )


def _successor_pairs(history: DataFrame, steps_ahead: int) -> DataFrame:
    """Pair each course with every `successor` the same student took within the next `steps_ahead` courses."""
    # Replicate each row into any earlier chunks whose lookahead window includes it.
    chunk_expr = f"explode(sequence(greatest(place - {steps_ahead:d}, 0) DIV {_STRETCH}, place DIV {_STRETCH}))"
    chunked = history.selectExpr(
        "student_id", "place", "course_id", f"{chunk_expr} AS stretch"
    )
    window = f"PARTITION BY student_id, stretch ORDER BY place ROWS BETWEEN CURRENT ROW AND {steps_ahead:d} FOLLOWING"
    return (
        chunked.repartition(
            estimate_partition_count(history.sparkSession, history.count()),
            "student_id",
            "stretch",
        )
        .selectExpr(
            "*", f"collect_list(struct(place, course_id)) OVER ({window}) AS ahead"
        )
        .where(f"stretch = place DIV {_STRETCH}")
        .selectExpr("course_id", "place", "inline(ahead) AS (later_place, successor)")
        .where("later_place > place")
    )


def _successor_candidates(
    history: DataFrame, courses: DataFrame, longest: int, model: SuccessorModel
) -> DataFrame:
    """Return the successors of each student's courses as candidate arrays (`offered`).

    `takers` holds how many of the source course's `students` went on to take each successor.
    """
    pair_counts = (
        _successor_pairs(history, model.steps_ahead)
        .groupBy("course_id", "successor")
        .count()
    )
    ranked = top_n_rows_per_group(
        pair_counts, "course_id", ["-count", "successor"], model.successors + longest
    )
    offset = expr(f"position - 1 - (position - 1) % {_LISTED_OFFERS} AS skipped")
    batch_agg = expr(
        "sort_array(collect_list(struct(position, successor, count))) AS listed"
    )
    batches = (
        ranked.join(courses, "course_id")
        .groupBy("course_id", "popularity_rank", "students", offset)
        .agg(batch_agg)
    )
    successors = batches.selectExpr(
        "course_id", "students", "skipped", "listed.successor", "listed.count"
    )

    with_limits = history.selectExpr(
        "*", f"{model.successors:d} + IF(steps_since = 0, int(place), 0) AS wanted"
    )
    with_offsets = with_limits.selectExpr(
        "*",
        f"explode(sequence(0, greatest(wanted - 1, 0), {_LISTED_OFFERS})) AS skipped",
    )
    return lookup(with_offsets, successors, ["course_id", "skipped"]).selectExpr(
        "student_id",
        "slice(successor, 1, wanted - skipped) AS offered",
        "slice(count, 1, wanted - skipped) AS takers",
        "students",
        "steps_since",
    )


def _popular_candidates(
    db: Database, history: DataFrame, courses: DataFrame, longest: int, limit: int
) -> DataFrame:
    """Return the n + `limit` most popular courses for a student with n courses, so at least `limit` are new.

    Each row represents the rank range `first_rank` to `last_rank`. Only courses ranked beyond
    `_CARRIED_RANKS` are listed by id in `offered`.
    """
    base_ranges = db.keyed("student", "1L AS first_rank", f"{limit:d}L AS last_rank")
    extra_ranges = history.where("steps_since = 0").selectExpr(
        "student_id", f"{limit + 1:d}L", f"place + {limit:d}"
    )
    candidates = base_ranges.union(extra_ranges)
    if longest + limit <= _CARRIED_RANKS:
        return candidates
    base_ranks = db.keyed("student", f"explode(sequence(1L, {limit:d}L)) AS first_rank")
    required_ranks = base_ranks.union(
        history.selectExpr("student_id", f"place + {limit:d}")
    )
    ranking = courses.selectExpr(
        "popularity_rank AS first_rank", "array(course_id) AS offered"
    )
    return union_all(
        [
            candidates,
            required_ranks.where(f"first_rank > {_CARRIED_RANKS}").join(
                ranking, "first_rank"
            ),
        ]
    )


def _explode_candidates(
    candidates: DataFrame, top_ids: Sequence[int], model: SuccessorModel
) -> DataFrame:
    """Explode candidate arrays. A successor's `evidence` is its smoothed transition rate, decayed by `steps_since`."""
    popular_expr = f"slice(CAST(array({id_list(top_ids)}) AS array<bigint>), first_rank, last_rank - first_rank + 1)"
    rate_expr = f"takers[index] / (students + {model.prior_students:d})"
    return candidates.selectExpr(
        "*", f"posexplode(coalesce(offered, {popular_expr})) AS (index, course_id)"
    ).selectExpr(
        "student_id",
        "course_id",
        f"ceil({_SCORE_UNIT} * ({rate_expr}) * pow({model.decay}D, steps_since)) AS evidence",
        "first_rank + index AS popularity_rank",
        "taken",
    )


def _rank_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    """Return each student's top `limit` courses not yet taken, ranked by total `evidence`, then by popularity."""
    agg_exprs = (
        f"coalesce(sum(evidence), 0) / {_SCORE_UNIT} AS score",
        "min(popularity_rank) AS popularity_rank",
        "count(taken) AS times_taken",
    )
    scored = candidates.groupBy("student_id", "course_id").agg(*exprs(*agg_exprs))
    sort_keys = ["-score", "popularity_rank IS NULL", "popularity_rank", "course_id"]
    top_candidates = top_n_rows_per_group(
        scored.where("times_taken = 0"), "student_id", sort_keys, limit
    )
    return top_candidates.select("student_id", "position", "course_id", "score")
