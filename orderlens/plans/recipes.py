"""Ingredients: recipes by name, popular changes, per-line ingredient lists and labels,
topping usage and weekly demand.

Per-line texts are derived within each line: a small table of products carries each recipe
and the list of toppings, so one join on the product is all a line needs and no line is
shuffled. Totals (usage, demand) first count lines per distinct ``(pizza_id, exclusions,
extras)`` with a map-side combine, then parse each combination once. Spark's own size
threshold and adaptive execution choose how the small tables are joined.

List rule: NULL, '' or 'null' is an empty list; otherwise the text is split at commas,
tokens are trimmed, and the list is readable only if every token is a run of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.cleaning import id_list, is_present, week_start
from orderlens.operators.ranking import top_rows
from orderlens.plans.orders import delivered_lines

COMBO = ["pizza_id", "exclusions", "extras"]

# DuckDB spelling of the list rule, for the reference statements.
_TOKENS_SQL = "list_transform(string_split({c}, ','), lambda t: regexp_replace(t, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"
ID_LIST_SQL = (
    "(CASE WHEN {c} IS NULL OR {c} IN ('', 'null') THEN CAST([] AS BIGINT[]) "
    "WHEN list_bool_and(list_transform(" + _TOKENS_SQL + ", lambda t: regexp_full_match(t, '[0-9]+'))) "
    "THEN list_transform(" + _TOKENS_SQL + ", lambda t: TRY_CAST(t AS BIGINT)) END)"
)


def _ids(c: str) -> str:
    return ID_LIST_SQL.format(c=c)


# ---------------------------------------------------------------------------
# building blocks


def parsed_recipes(recipes: DataFrame) -> DataFrame:
    """Readable recipes as ``pizza_id, recipe_ids``; unreadable ones are dropped."""
    return recipes.select("pizza_id", id_list("toppings").alias("recipe_ids")).where(
        F.col("recipe_ids").isNotNull()
    )


def topping_names(toppings: DataFrame) -> DataFrame:
    return toppings.select("topping_id", "topping_name")


def topping_quantities(combos: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per input row (a product and two raw lists), each known topping with quantity > 0.

    Quantity is 1 when the topping is in the recipe and not excluded, plus its count in
    the extras. Rows without a readable recipe, or with an unreadable list, give none.
    All other input columns are carried through.
    """
    t = F.col("topping_id")
    rows = (
        combos.join(parsed_recipes(recipes), "pizza_id", "inner")
        .withColumn("_excl", id_list("exclusions"))
        .withColumn("_extra", id_list("extras"))
        .where(F.col("_excl").isNotNull() & F.col("_extra").isNotNull())
        .withColumn("topping_id", F.explode(F.array_distinct(F.concat("recipe_ids", "_extra"))))
    )
    # An id beyond the bigint range parses to a null element; it must not hide the others.
    excluded = F.coalesce(F.array_contains("_excl", t), F.lit(False))
    standard = (F.array_contains("recipe_ids", t) & ~excluded).cast("bigint")
    added = F.size(F.filter("_extra", lambda e: e == t)).cast("bigint")
    return (
        rows.withColumn("qty", standard + added)
        .where(F.col("qty") > 0)
        .join(topping_names(toppings), "topping_id", "inner")
        .drop("recipe_ids", "_excl", "_extra")
    )


def with_topping_list(products: DataFrame, toppings: DataFrame) -> DataFrame:
    """``pizza_id, pizza_name, toppings``: each product with all toppings in name order."""
    entry = F.struct(F.lower("topping_name").alias("key"), F.col("topping_name").alias("name"), F.col("topping_id").alias("id"))
    listed = toppings.agg(F.array_sort(F.collect_list(entry))).scalar()
    return products.select("pizza_id", "pizza_name", listed.alias("_toppings"))


def with_readable_changes(lines: DataFrame) -> DataFrame:
    """Lines with their parsed lists as ``_excl`` and ``_extra``."""
    return lines.select(
        "order_id", "customer_id", "pizza_id",
        id_list("exclusions").alias("_excl"), id_list("extras").alias("_extra"),
    )


# ---------------------------------------------------------------------------
# recipes and popular changes


def standard_ingredients(
    recipes: DataFrame, products: DataFrame, toppings: DataFrame
) -> DataFrame:
    """One row per product and standard topping, with both names."""
    names = products.select("pizza_id", "pizza_name")
    return (
        parsed_recipes(recipes)
        .select("pizza_id", F.explode(F.array_distinct("recipe_ids")).alias("topping_id"))
        .join(names, "pizza_id", "left")
        .join(topping_names(toppings), "topping_id", "left")
        .select("pizza_id", "pizza_name", "topping_id", "topping_name")
    )


def recipe_toppings(
    recipes: DataFrame, toppings: DataFrame, pizza_id: int | None = None
) -> DataFrame:
    """Topping names of one product's standard recipe (or of every product), in list order."""
    parsed = parsed_recipes(recipes)
    if pizza_id is not None:
        parsed = parsed.where(F.col("pizza_id") == F.lit(pizza_id))
    return (
        parsed.select("pizza_id", F.posexplode("recipe_ids").alias("position", "topping_id"))
        .join(topping_names(toppings), "topping_id", "inner")
        .select("pizza_id", "position", "topping_id", "topping_name")
    )


STANDARD_INGREDIENTS_SQL = f"""
WITH r AS (SELECT pizza_id, {_ids('toppings')} AS ids FROM recipes),
e AS (SELECT DISTINCT pizza_id, unnest(ids) AS topping_id FROM r WHERE ids IS NOT NULL)
SELECT e.pizza_id, p.pizza_name, e.topping_id, t.topping_name
FROM e LEFT JOIN products p ON e.pizza_id = p.pizza_id
LEFT JOIN toppings t ON e.topping_id = t.topping_id
"""


def _top_listed(lines: DataFrame, toppings: DataFrame, column: str, count_name: str):
    texts = lines.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    counts = (
        texts.select(F.explode(id_list(column)).alias("topping_id"), "n")
        .join(topping_names(toppings), "topping_id", "inner")
        .groupBy("topping_id", "topping_name")
        .agg(F.sum("n").cast("bigint").alias(count_name))
    )
    return top_rows(counts, [F.desc(count_name), F.asc("topping_id")], 1)


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The topping added most often over all lines (repeats within a line count)."""
    return _top_listed(lines, toppings, "extras", "extras_count")


def _top_listed_sql(column: str, count_name: str) -> str:
    return f"""
WITH e AS (SELECT unnest({_ids(column)}) AS topping_id FROM delivery_lines)
SELECT e.topping_id, t.topping_name, CAST(count(*) AS BIGINT) AS {count_name}
FROM e JOIN toppings t ON e.topping_id = t.topping_id
GROUP BY e.topping_id, t.topping_name
ORDER BY {count_name} DESC, e.topping_id LIMIT 1
"""


TOP_EXTRA_SQL = _top_listed_sql("extras", "extras_count")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The topping excluded most often over all lines."""
    return _top_listed(lines, toppings, "exclusions", "exclusions_count")


TOP_EXCLUSION_SQL = _top_listed_sql("exclusions", "exclusions_count")


def _top_text(lines: DataFrame, column: str, count_name: str) -> DataFrame:
    counts = (
        lines.where(is_present(column))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return top_rows(counts, [F.desc(count_name), F.asc(column)], 1)


def top_extras_string(lines: DataFrame) -> DataFrame:
    """The most frequent extras text exactly as typed."""
    return _top_text(lines, "extras", "extras_count")


def _top_text_sql(column: str, count_name: str) -> str:
    return f"""
SELECT {column}, CAST(count(*) AS BIGINT) AS {count_name} FROM delivery_lines
WHERE {column} IS NOT NULL AND {column} NOT IN ('', 'null')
GROUP BY {column} ORDER BY {count_name} DESC, {column} LIMIT 1
"""


TOP_EXTRAS_STRING_SQL = _top_text_sql("extras", "extras_count")


def top_exclusions_string(lines: DataFrame) -> DataFrame:
    """The most frequent exclusions text exactly as typed."""
    return _top_text(lines, "exclusions", "exclusions_count")


TOP_EXCLUSIONS_STRING_SQL = _top_text_sql("exclusions", "exclusions_count")


# ---------------------------------------------------------------------------
# per-line ingredients and labels


def ingredient_list(
    lines: DataFrame, recipes: DataFrame, products: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Every line's ingredients: '<product>: ' and the toppings in name order, '2x' marking doubles.

    NULL where the product or its recipe is unknown or a change list cannot be read.
    """
    def counted(t: Column) -> Column:
        # An id beyond the bigint range parses to a null element; it must not hide the others.
        excluded = F.coalesce(F.array_contains("_excl", t["id"]), F.lit(False))
        standard = F.coalesce(F.array_contains("recipe_ids", t["id"]), F.lit(False)) & ~excluded
        added = F.size(F.filter("_extra", lambda e: e == t["id"]))
        return F.struct(t["name"].alias("name"), (standard.cast("int") + added).alias("qty"))

    def text() -> Column:
        used = F.filter(F.transform("_toppings", counted), lambda t: t["qty"] > 0)
        shown = F.transform(
            used, lambda t: F.when(t["qty"] > 1, F.concat(t["qty"].cast("string"), F.lit("x"), t["name"])).otherwise(t["name"])
        )
        return F.concat("pizza_name", F.lit(": "), F.array_join(F.coalesce(shown, F.array()), ", "))

    # Most lines have no change: their text is made once for each product.
    unchanged = F.array().cast("array<bigint>")
    known = (
        with_topping_list(products, toppings)
        .join(parsed_recipes(recipes).where("recipe_ids IS NOT NULL"), "pizza_id", "inner")
        .withColumns({"_excl": unchanged, "_extra": unchanged})
        .withColumn("_standard", text())
        .drop("_excl", "_extra")
    )
    readable = F.col("_excl").isNotNull() & F.col("_extra").isNotNull()
    return with_readable_changes(lines).join(known, "pizza_id", "left").select(
        "order_id",
        "customer_id",
        "pizza_id",
        F.when((F.size("_excl") == 0) & (F.size("_extra") == 0), F.col("_standard")).when(readable, text()).alias("ingredients"),
    )


_LINE_QTY_CTE = f"""
lines AS (SELECT row_number() OVER () AS line_no, * FROM delivery_lines),
parsed AS (
    SELECT l.line_no, l.pizza_id, r.ids AS recipe_ids,
           {_ids('l.exclusions')} AS excl, {_ids('l.extras')} AS extra
    FROM lines l JOIN (SELECT pizza_id, {_ids('toppings')} AS ids FROM recipes) r
    ON l.pizza_id = r.pizza_id
    WHERE r.ids IS NOT NULL
),
cand AS (
    SELECT line_no, recipe_ids, excl, extra, unnest(list_distinct(list_concat(recipe_ids, extra))) AS tid
    FROM parsed WHERE excl IS NOT NULL AND extra IS NOT NULL
),
qty AS (
    SELECT c.line_no, c.tid AS topping_id, t.topping_name,
           (CASE WHEN list_contains(recipe_ids, tid) AND NOT list_contains(excl, tid) THEN 1 ELSE 0 END)
           + len(list_filter(extra, lambda e: e = tid)) AS qty
    FROM cand c JOIN toppings t ON c.tid = t.topping_id
)"""

INGREDIENT_LIST_SQL = f"""
WITH {_LINE_QTY_CTE},
txt AS (
    SELECT line_no, string_agg(CASE WHEN qty >= 2 THEN qty || 'x' || topping_name ELSE topping_name END,
                               ', ' ORDER BY lower(topping_name), topping_name) AS s
    FROM qty WHERE qty > 0 GROUP BY line_no
),
ok AS (
    SELECT p.line_no FROM parsed p JOIN products pr ON p.pizza_id = pr.pizza_id
    WHERE p.excl IS NOT NULL AND p.extra IS NOT NULL
)
SELECT l.order_id, l.customer_id, l.pizza_id,
       CASE WHEN ok.line_no IS NOT NULL THEN pr.pizza_name || ': ' || coalesce(txt.s, '') END AS ingredients
FROM lines l LEFT JOIN ok ON l.line_no = ok.line_no
LEFT JOIN products pr ON l.pizza_id = pr.pizza_id
LEFT JOIN txt ON l.line_no = txt.line_no
"""


def double_topping_lines(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Lines whose extras only repeat recipe toppings; one row per extra occurrence."""
    extra = id_list("extras")
    return (
        lines.join(parsed_recipes(recipes), "pizza_id", "inner")
        .withColumn("_extra", extra)
        .where(
            (F.size("_extra") > 0)
            & F.forall("_extra", lambda e: F.array_contains("recipe_ids", e))
        )
        .select("order_id", "pizza_id", F.explode("_extra").alias("topping_id"))
    )


DOUBLE_TOPPING_LINES_SQL = f"""
WITH p AS (
    SELECT l.order_id, l.pizza_id, r.ids AS recipe_ids, {_ids('l.extras')} AS extra
    FROM delivery_lines l JOIN (SELECT pizza_id, {_ids('toppings')} AS ids FROM recipes) r
    ON l.pizza_id = r.pizza_id WHERE r.ids IS NOT NULL
)
SELECT order_id, pizza_id, unnest(extra) AS topping_id FROM p
WHERE len(extra) > 0 AND list_bool_and(list_transform(extra, lambda e: list_contains(recipe_ids, e)))
"""


def order_labels(lines: DataFrame, products: DataFrame, toppings: DataFrame) -> DataFrame:
    """A readable label per line: product, then '; without: ...' and '; with: ...'."""

    def section(ids: str, title: str) -> Column:
        names = F.flatten(
            F.transform(
                ids, lambda i: F.transform(F.filter("_toppings", lambda t: t["id"] == i), lambda t: t["name"])
            )
        )
        return F.when(F.size(names) > 0, F.concat(F.lit(title), F.array_join(names, ", "))).otherwise("")

    return with_readable_changes(lines).join(with_topping_list(products, toppings), "pizza_id", "left").select(
        "order_id",
        "customer_id",
        "pizza_id",
        F.when(
            F.col("_excl").isNotNull() & F.col("_extra").isNotNull(),
            F.concat("pizza_name", section("_excl", "; without: "), section("_extra", "; with: ")),
        ).alias("label"),
    )


ORDER_LABELS_SQL = f"""
WITH lines AS (SELECT row_number() OVER () AS line_no, * FROM delivery_lines),
p AS (
    SELECT l.line_no, pr.pizza_name, {_ids('l.exclusions')} AS excl, {_ids('l.extras')} AS extra
    FROM lines l JOIN products pr ON l.pizza_id = pr.pizza_id
),
ok AS (SELECT * FROM p WHERE excl IS NOT NULL AND extra IS NOT NULL),
ex AS (
    SELECT line_no, string_agg(t.topping_name, ', ' ORDER BY pos) AS s
    FROM (SELECT line_no, unnest(excl) AS tid, unnest(range(len(excl))) AS pos FROM ok) u
    JOIN toppings t ON u.tid = t.topping_id GROUP BY line_no
),
ad AS (
    SELECT line_no, string_agg(t.topping_name, ', ' ORDER BY pos) AS s
    FROM (SELECT line_no, unnest(extra) AS tid, unnest(range(len(extra))) AS pos FROM ok) u
    JOIN toppings t ON u.tid = t.topping_id GROUP BY line_no
)
SELECT l.order_id, l.customer_id, l.pizza_id,
       CASE WHEN ok.line_no IS NOT NULL THEN ok.pizza_name
            || coalesce('; without: ' || ex.s, '') || coalesce('; with: ' || ad.s, '') END AS label
FROM lines l LEFT JOIN ok ON l.line_no = ok.line_no
LEFT JOIN ex ON l.line_no = ex.line_no LEFT JOIN ad ON l.line_no = ad.line_no
"""


# ---------------------------------------------------------------------------
# usage totals


def ingredient_usage(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Quantity of each topping on delivered lines after changes, most used first."""
    combos = (
        delivered_lines(lines, deliveries)
        .groupBy(*COMBO)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        topping_quantities(combos, recipes, toppings)
        .groupBy("topping_id", "topping_name")
        .agg(F.sum(F.col("qty") * F.col("n")).cast("bigint").alias("quantity"))
        .orderBy(F.desc("quantity"), F.asc("topping_id"))
    )


INGREDIENT_USAGE_SQL = f"""
WITH {_LINE_QTY_CTE.replace("FROM delivery_lines", "FROM delivery_lines WHERE order_id IN "
                             "(SELECT order_id FROM deliveries WHERE cancellation IS NULL "
                             "OR cancellation IN ('', 'null'))")}
SELECT topping_id, topping_name, CAST(sum(qty) AS BIGINT) AS quantity
FROM qty WHERE qty > 0 GROUP BY topping_id, topping_name
ORDER BY quantity DESC, topping_id
"""


def recipe_usage_all_lines(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Lines whose product's standard recipe holds each topping, ignoring changes."""
    per_product = lines.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_product.join(parsed_recipes(recipes), "pizza_id", "inner")
        .select(F.explode(F.array_distinct("recipe_ids")).alias("topping_id"), "n")
        .groupBy("topping_id")
        .agg(F.sum("n").cast("bigint").alias("count_topping"))
        .where(F.col("count_topping") > 0)
    )


RECIPE_USAGE_ALL_LINES_SQL = f"""
WITH r AS (SELECT pizza_id, list_distinct({_ids('toppings')}) AS ids FROM recipes),
e AS (SELECT pizza_id, unnest(ids) AS topping_id FROM r WHERE ids IS NOT NULL)
SELECT e.topping_id, CAST(count(*) AS BIGINT) AS count_topping
FROM delivery_lines l JOIN e ON l.pizza_id = e.pizza_id
GROUP BY e.topping_id
"""


def weekly_ingredient_demand(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Topping quantities on delivered lines per week (weeks start on Monday)."""
    combos = (
        delivered_lines(lines, deliveries)
        .where(F.col("order_time").isNotNull())
        .groupBy(week_start("order_time").alias("week_start"), *COMBO)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        topping_quantities(combos, recipes, toppings)
        .groupBy("week_start", "topping_id", "topping_name")
        .agg(F.sum(F.col("qty") * F.col("n")).cast("bigint").alias("quantity"))
        .select("week_start", "topping_id", "topping_name", "quantity")
    )


WEEKLY_INGREDIENT_DEMAND_SQL = f"""
WITH {_LINE_QTY_CTE.replace(
    "FROM delivery_lines",
    "FROM delivery_lines WHERE order_time IS NOT NULL AND order_id IN "
    "(SELECT order_id FROM deliveries WHERE cancellation IS NULL OR cancellation IN ('', 'null'))",
)},
wk AS (SELECT line_no, CAST(date_trunc('week', order_time) AS DATE) AS week_start FROM lines)
SELECT wk.week_start, q.topping_id, q.topping_name, CAST(sum(q.qty) AS BIGINT) AS quantity
FROM qty q JOIN wk ON q.line_no = wk.line_no
WHERE q.qty > 0 GROUP BY 1, 2, 3
"""


def topping_exclusion_rate(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Per product and standard topping: how often ordering customers removed it.

    Over all lines of products with a readable recipe and a readable exclusions list,
    any delivery status: ``lines`` counts the product's lines, ``excluded_lines`` those
    whose exclusions name the topping (once per line, however often it is named), and
    ``exclusion_rate`` is their ratio. Lines are first counted per raw exclusions text,
    so the list is parsed once per distinct text.
    """
    texts = (
        lines.groupBy("pizza_id", "exclusions")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_excl", id_list("exclusions"))
        .where(F.col("_excl").isNotNull())
    )
    per_topping = (
        texts.join(parsed_recipes(recipes), "pizza_id", "inner")
        .select(
            "pizza_id", "n", "_excl",
            F.explode(F.array_distinct("recipe_ids")).alias("topping_id"),
        )
        .groupBy("pizza_id", "topping_id")
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.sum(F.when(F.array_contains("_excl", F.col("topping_id")), F.col("n")).otherwise(0))
            .cast("bigint")
            .alias("excluded_lines"),
        )
    )
    return per_topping.join(topping_names(toppings), "topping_id", "left").select(
        "pizza_id",
        "topping_id",
        "topping_name",
        "lines",
        "excluded_lines",
        (F.col("excluded_lines") / F.col("lines")).alias("exclusion_rate"),
    )


TOPPING_EXCLUSION_RATE_SQL = f"""
WITH r AS (SELECT pizza_id, list_distinct({_ids('toppings')}) AS ids FROM recipes),
l AS (SELECT pizza_id, {_ids('exclusions')} AS excl FROM delivery_lines),
e AS (
    SELECT l.pizza_id, unnest(r.ids) AS topping_id, l.excl
    FROM l JOIN r ON l.pizza_id = r.pizza_id
    WHERE l.excl IS NOT NULL AND r.ids IS NOT NULL
),
c AS (
    SELECT pizza_id, topping_id, count(*) AS lines,
           count(*) FILTER (WHERE list_contains(excl, topping_id)) AS excluded_lines
    FROM e GROUP BY 1, 2
)
SELECT c.pizza_id, c.topping_id, t.topping_name, CAST(c.lines AS BIGINT) AS lines,
       CAST(c.excluded_lines AS BIGINT) AS excluded_lines,
       CAST(c.excluded_lines AS DOUBLE) / c.lines AS exclusion_rate
FROM c LEFT JOIN toppings t ON c.topping_id = t.topping_id
"""
