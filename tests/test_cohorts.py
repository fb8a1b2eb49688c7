"""Cohort values and discount costs on small made-up tables, with the expected rows typed out."""

from __future__ import annotations

from conftest import bag, ts

from tierline.operators.cohorts import cohort_ltv, discount_cost

USERS = "id bigint, created_at timestamp_ntz"
SALES = "user_id bigint, created_at timestamp_ntz, amount bigint"


def _tables(spark):
    # User 1 is stored twice, user 3 never buys, and user 9 is unknown.
    users = [(1, ts("2024-01-31 23:00:00")), (1, ts("2024-02-02")), (2, ts("2024-01-05")), (3, ts("2024-02-01"))]
    sales = [
        (2, ts("2023-12-31 10:00:00"), 10),
        (1, ts("2024-01-10"), 600_000),
        (1, ts("2024-01-10 23:59:59"), 100),
        (1, ts("2024-01-11"), 200),
        (1, ts("2024-01-11"), 200),
        (2, ts("2024-03-01"), -50),
        (9, ts("2024-03-01"), 5_000_000),
    ]
    return spark.createDataFrame(users, USERS), spark.createDataFrame(sales, SALES)


def test_cohorts_follow_their_first_registration(spark):
    assert bag(cohort_ltv(*_tables(spark)).collect()) == bag(
        [
            (202401, -1, 2, 1, 10, 10, 5.0),
            (202401, 0, 2, 1, 600_500, 600_510, 300_255.0),
            (202401, 2, 2, 1, -50, 600_460, 300_230.0),
        ]
    )


def test_discounts_follow_the_class_of_the_day_before(spark):
    # User 1 counts double, so 600,100 spent makes class B from the next day on.
    assert bag(discount_cost(*_tables(spark)).collect()) == bag(
        [(202312, "A", 1, 10, 0.0), (202401, "A", 2, 600_100, 0.0), (202401, "B", 2, 400, 20.0), (202403, "A", 1, -50, 0.0)]
    )
