"""Credit score formula: a pseudo-random base score plus an income bonus, capped and mapped to a grade."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring rules: base score range, points per full income step, score cap and grade thresholds.
MIN_BASE_SCORE = 300
MAX_BASE_SCORE = 600
INCOME_STEP = 1000
POINTS_PER_STEP = 10
SCORE_CAP = 990
GRADE_A_MIN_SCORE = 800
GRADE_B_MIN_SCORE = 600
GRADES = ("A", "B", "C")

DEFAULT_SEED = 42


def seed_prefix(seed: int) -> str:
    """Return the salt that is prepended to a key before hashing."""
    return f"{seed}:score:"


def bounded_draw(
    key: Column,
    low: int = MIN_BASE_SCORE,
    high: int = MAX_BASE_SCORE,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a pseudo-random integer from ``low`` to ``high`` inclusive, determined by the seed and key.

    Unlike ``rand``, a hash is deterministic regardless of partitioning and task retries.
    """
    if high < low:
        raise ValueError(f"Cannot draw from the empty range {low} to {high}")
    digest = F.md5(F.concat(F.lit(seed_prefix(seed)), key))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (hash_value % (high - low + 1) + low).cast("int")


def income_bonus(income: Column) -> Column:
    """Compute the bonus points for an income, rounding down to a full step: an income of -1500 gives -20."""
    return F.floor(income / INCOME_STEP) * POINTS_PER_STEP


def credit_score(income: Column, base_score: Column) -> Column:
    """Compute the capped score, with no lower bound. Return null rather than the cap if either input is null."""
    capped_score = F.least(base_score + income_bonus(income), F.lit(SCORE_CAP))
    return F.when(income.isNotNull() & base_score.isNotNull(), capped_score).cast("int")


def score_from_risk(probability: Column) -> Column:
    """Map a probability of default linearly onto the standard score range, rounding half up."""
    points = SCORE_CAP - (SCORE_CAP - MIN_BASE_SCORE) * probability
    return F.floor(points + 0.5).cast("int")


def credit_grade(score: Column) -> Column:
    """Map a score to grade A, B or C, or to null if the score is null."""
    return (
        F.when(score >= GRADE_A_MIN_SCORE, "A")
        .when(score >= GRADE_B_MIN_SCORE, "B")
        .when(score.isNotNull(), "C")
    )
