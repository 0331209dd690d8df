"""Per-account user rosters, as numbered seats, paginated lists or a single array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.ranking import with_preceding_sum
from keelwatch.operators.signals import drop_null_account_ids


def assign_seat_numbers(users: DataFrame) -> DataFrame:
    """Assign each account's distinct users a 0-based `seat` number, ordered by user id."""
    distinct_users = (
        drop_null_account_ids(users).select("account_id", "user_id").distinct()
    )
    return with_preceding_sum(distinct_users, "seat", ["user_id"], per=["account_id"])


def roster_pages(users: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each account's sorted, distinct user ids into pages numbered from 1.

    No row or task holds more than a page of one account, so this scales to accounts of any size.
    """
    page = (F.floor(F.col("seat") / page_size) + 1).alias("page")
    return (
        assign_seat_numbers(users)
        .groupBy("account_id", page)
        .agg(F.sort_array(F.collect_list("user_id")).alias("user_ids"))
    )


def account_rosters(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Join each account row to the sorted ids of all its user rows, dropping accounts with none.

    Each roster is a single array, so the largest must fit within Spark's 2 GB row limit (about
    80 million ids). Use `roster_pages` for larger accounts.
    """
    rosters = (
        drop_null_account_ids(users)
        .groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list("user_id")).alias("user_ids"),
            F.count("*").alias("user_count"),
        )
    )
    # A sort-merge join reuses the rosters' partitioning, so only the account rows are shuffled.
    return accounts.select("account_id", "plan_tier").join(
        rosters.hint("merge"), "account_id"
    )
