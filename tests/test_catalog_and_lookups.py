"""Catalog sinks (create, append, replace, view) and the single-key lookups."""

import pytest
from pyspark.sql import types as T

from orderlens.plans import loyalty, recipes
from orderlens.sources.catalog import append_rows, declare_table, publish_table, register_view
from orderlens.sources.tables import LOYALTY_SCHEMAS, Tables


def test_create_append_replace_round_trip(spark):
    schema = LOYALTY_SCHEMAS["diner_menu"]
    declare_table(spark, "scratch", "menu_rt", schema)
    assert spark.table("scratch.menu_rt").count() == 0
    # Quoted numbers are coerced to the declared integer types on append.
    rows = spark.createDataFrame([("1", "sushi", "10"), ("2", "curry", "15")],
                                 "product_id string, product_name string, price string")
    appended = append_rows(rows, "scratch", "menu_rt")
    assert sorted((r.product_id, r.price) for r in appended.collect()) == [(1, 10), (2, 15)]
    assert [f.dataType for f in appended.schema] == [f.dataType for f in schema]
    append_rows(rows.limit(1), "scratch", "menu_rt")
    assert spark.table("scratch.menu_rt").count() == 3
    replaced = publish_table(spark.createDataFrame([(3, "ramen", 12)], schema), "scratch", "menu_rt")
    assert [r.product_name for r in replaced.collect()] == ["ramen"]


def test_append_rejects_values_that_do_not_fit(spark):
    declare_table(spark, "scratch", "menu_bad", LOYALTY_SCHEMAS["diner_menu"])
    rows = spark.createDataFrame([("one", "sushi", "10")], "product_id string, product_name string, price string")
    with pytest.raises(Exception):
        append_rows(rows, "scratch", "menu_bad")
    assert spark.table("scratch.menu_bad").count() == 0


def test_view(spark):
    df = spark.createDataFrame([(1,), (2,)], T.StructType([T.StructField("a", T.LongType())]))
    register_view(df, "two_rows")
    assert spark.sql("SELECT sum(a) AS s FROM two_rows").first().s == 3


def test_first_product_of_one_customer(spark, odd_dir):
    t = Tables(spark, odd_dir)
    everyone = loyalty.first_product(t.diner_purchases)
    some = everyone.orderBy("customer_id").first()
    spelled = " " + some.customer_id.lower() + " "
    one = loyalty.first_product(t.diner_purchases, spelled).collect()
    assert [(r.customer_id, r.product_id) for r in one] == [(some.customer_id, some.product_id)]
    assert loyalty.first_product(t.diner_purchases, "NOBODY").count() == 0


def test_recipe_toppings_of_one_product(spark, odd_dir):
    t = Tables(spark, odd_dir)
    every = recipes.recipe_toppings(t.recipes, t.toppings)
    one = recipes.recipe_toppings(t.recipes, t.toppings, pizza_id=2).orderBy("position").collect()
    assert one and all(r.pizza_id == 2 for r in one)
    assert [r.position for r in one] == sorted(r.position for r in one)
    assert every.where("pizza_id = 2").count() == len(one)
