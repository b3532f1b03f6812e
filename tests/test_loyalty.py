"""Loyalty analyses against their DuckDB statements, on the regular and the odd tables."""

import pytest

from orderlens import jobs
from orderlens.plans import loyalty

from compare import assert_same_rows

CASES = [
    ("customer_spend", loyalty.CUSTOMER_SPEND_SQL),
    ("visit_days", loyalty.VISIT_DAYS_SQL),
    ("first_item", loyalty.FIRST_ITEM_SQL),
    ("first_order_date", loyalty.FIRST_ORDER_DATE_SQL),
    ("item_purchase_counts", loyalty.ITEM_PURCHASE_COUNTS_SQL),
    ("most_purchased_item", loyalty.MOST_PURCHASED_ITEM_SQL),
    ("favourite_items", loyalty.FAVOURITE_ITEMS_SQL),
    ("loyalty_points", loyalty.LOYALTY_POINTS_SQL),
    ("top_customers_by_spend", loyalty.TOP_CUSTOMERS_BY_SPEND_SQL),
    ("first_item_after_join", loyalty.FIRST_ITEM_AFTER_JOIN_SQL),
    ("last_item_before_join", loyalty.LAST_ITEM_BEFORE_JOIN_SQL),
    ("first_item_before_join", loyalty.FIRST_ITEM_BEFORE_JOIN_SQL),
    ("pre_join_spend", loyalty.PRE_JOIN_SPEND_SQL),
    ("promo_points", loyalty.PROMO_POINTS_SQL),
    ("member_spend_split", loyalty.MEMBER_SPEND_SPLIT_SQL),
    ("customer_profile", loyalty.CUSTOMER_PROFILE_SQL),
    ("clean_purchases", loyalty.CLEAN_PURCHASES_SQL),
    ("member_visit_lift", loyalty.MEMBER_VISIT_LIFT_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, which, name, sql):
    data_dir = f"{data_root}/{which}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, sql, ordered=name == "top_customers_by_spend")
