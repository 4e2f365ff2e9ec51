"""Preparation of the review dump: filters, semi joins and the review band.

These cut the raw business, review and reviewer dumps down to what the
scoring and graph jobs need: open businesses, their distinct reviews, the
recent reviews of businesses with a moderate review count, and the elite,
well-connected reviewers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.lists import is_listed, split_list
from hedonic.sources.tables import COMPLIMENTS

# Reviewer columns that the cohort jobs never use.
SLIM_USER_DROP = ["average_stars", "useful", "funny", "cool", "member_since", *COMPLIMENTS]


def slim(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] | None = None) -> DataFrame:
    """Keep only ``keep`` columns, or drop ``drop`` columns."""
    if keep is not None:
        return df.select(*keep)
    return df.drop(*(drop or []))


def open_businesses(business: DataFrame) -> DataFrame:
    """Businesses still open (``is_open = 1``), without the attributes record."""
    return business.where(F.col("is_open") == 1).drop("attributes")


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id: repeated deliveries are identical copies."""
    return reviews.dropDuplicates(["review_id"])


def reviews_of(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews whose business_id is one of ``businesses`` (a semi join)."""
    return reviews.join(businesses.select("business_id"), "business_id", "left_semi").select(*reviews.columns)


def reviews_in_band(reviews: DataFrame, lo: int = 100, hi: int = 300, after: str = "2017-01-01") -> DataFrame:
    """Reviews dated after ``after`` of businesses with lo..hi reviews in all.

    The count runs over all dates before the date filter and takes a review
    delivered twice once; only ids are shuffled for it, never texts.
    """
    counts = reviews.select("business_id", "review_id").distinct().groupBy("business_id").count()
    # The ids are hashed and the texts stream past them: sorted by business, those of the largest would fill one task.
    in_band = counts.where(F.col("count").between(lo, hi)).select("business_id").hint("shuffle_hash")
    recent = reviews.where(F.substring("date", 1, 10) > F.lit(after))
    return recent.join(in_band, "business_id", "left_semi").select(*reviews.columns)


def reviewed_businesses(business: DataFrame, keyed: DataFrame, key: str = "business_id") -> DataFrame:
    """Businesses that have a row in ``keyed`` (reviews or scores)."""
    return business.join(keyed.select(key), key, "left_semi")


def users_with_friends(users: DataFrame) -> DataFrame:
    """Reviewers whose friends value is present (not the literal None)."""
    return users.where(is_listed(F.col("friends")))


def elite_with_friends(users: DataFrame) -> DataFrame:
    """Reviewers who were elite in some year and list friends."""
    return users.where(is_listed(F.col("friends")) & is_listed(F.col("elite")))


def influential(users: DataFrame, fans: int = 10, reviews: int = 50) -> DataFrame:
    """Elite reviewers with friends, more than ``fans`` fans and ``reviews`` reviews."""
    return elite_with_friends(users).where((F.col("fans") > fans) & (F.col("review_count") > reviews))


def elite_years(col: str = "elite"):
    """The elite years of a reviewer as trimmed strings."""
    return split_list(F.col(col), ",")


def elite_in(users: DataFrame, year: int, match: str = "any") -> DataFrame:
    """Reviewers elite in ``year``.

    ``"any"``: the year is one element of the elite list; ``"only"``: the
    list is exactly that year.
    """
    y = str(year)
    if match == "only":
        return users.where(F.trim(F.col("elite")) == y)
    return users.where(F.array_contains(elite_years(), y))


def complete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null value in ``subset`` (default: every column).

    A null struct counts as missing; null fields inside a present struct and
    empty strings do not.
    """
    cols = subset if subset is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def with_any_tag(df: DataFrame, col: str, tags: list[str]) -> DataFrame:
    """Rows whose packed list ``col`` shares at least one value with ``tags``."""
    wanted = F.array(*[F.lit(t) for t in tags])
    return df.where(F.arrays_overlap(split_list(F.col(col), ",", none_literal=None), wanted))
