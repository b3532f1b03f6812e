"""What customers choose together or one after another, by frequent-pattern mining.

Both searches read their input several times, so pass a written table. Spark's own miner finds
the sets. It rounds the least share of rows in floating point, so it is lowered by a hair for
it, and the exact share is applied to the counts it returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.cleaning import id_list
from orderlens.plans.loyalty import CUSTOMER_ID_SQL, priced_purchases

SEQUENCE_SHARE = 0.1
TOPPING_SHARE = 0.002


def _often(count: Column, share: float, rows: DataFrame) -> Column:
    """Whether ``count`` is at least ``share`` of ``rows``, in exact decimals."""
    total = rows.agg(F.count("*").cast("decimal(20,0)")).scalar()
    return count.cast("decimal(20,0)") >= F.lit(Decimal(str(share))) * total


def visit_sequences(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """``customer_id, sequence``: the sets of menu items each customer bought, day by day."""
    return (
        priced_purchases(purchases, menu)
        .where("order_date IS NOT NULL")
        .groupBy("customer_id", "order_date")
        .agg(F.array_sort(F.collect_set("product_name")).alias("items"))
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("order_date", "items"))).alias("visits"))
        .select("customer_id", F.col("visits.items").alias("sequence"))
    )


def _states_after(sequences: pa.Array, items: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``starts, after``: where customers begin, and their state once they buy an item.

    A state is the number of the next visit, counted over all customers, with one more number
    after each one's last visit. ``after[state, item]`` is 0 where no later visit has the item.
    """
    days = sequences.flatten()
    visits = pc.fill_null(pc.list_value_length(sequences), 0).to_numpy()
    bought = pc.fill_null(pc.list_value_length(days), 0).to_numpy()
    item = pc.fill_null(pc.index_in(days.flatten(), value_set=pa.array(items, pa.string())), -1).to_numpy()
    ends = np.cumsum(visits + 1) - 1
    number = np.repeat(np.arange(len(days)) + np.repeat(np.arange(len(visits)), visits), bought)
    after = np.full((int(np.sum(visits + 1)), len(items)), np.iinfo(np.int32).max, dtype=np.int32)
    after[number[item >= 0], item[item >= 0]] = number[item >= 0] + 1
    after = np.minimum.accumulate(after[::-1])[::-1]
    # What only a later customer buys does not count.
    after[after > np.repeat(ends, visits + 1)[:, None]] = 0
    return ends - visits, after


def _followers(visits: DataFrame, items: list[str], paths: list[tuple[int, ...]]) -> DataFrame:
    """``path, item, customers``: how many customers follow each path and then buy each item.

    Paths are sorted tuples of places in ``items``; ``path`` is a place in ``paths``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(paths), len(items)), dtype=np.int64)
        for batch in batches:
            starts, after = _states_after(batch.column(0), items)
            # States after each item of the path before; neighbours mostly begin alike.
            states, before = [starts], ()
            for number, path in enumerate(paths):
                shared = next((i for i, (x, y) in enumerate(zip(path, before, strict=False)) if x != y), len(before))
                del states[shared + 1 :]
                for item in path[shared:]:
                    state = after[states[-1], item]
                    states.append(state[state > 0])
                counts[number] += np.count_nonzero(after[states[-1]], axis=0)
                before = path
        path, item = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(path), pa.array(item), pa.array(counts[path, item])], ["path", "item", "customers"]
        )

    found = visits.select("sequence").mapInArrow(count, "path bigint, item bigint, customers bigint")
    return found.groupBy("path", "item").agg(F.sum("customers").alias("customers"))


def item_sequences(visits: DataFrame, min_share: float = SEQUENCE_SHARE) -> DataFrame:
    """Items that at least ``min_share`` of the customers buy on successive visits.

    ``visits`` are those of ``visit_sequences``. ``confidence`` is the share of the customers
    with all items but the last who go on to buy it.

    Sequences grow by one item at a time: each pass over the customers counts who buys what
    after the sequences found last. Only frequent sequences, whose number does not depend on
    that of the customers, are held outside the tasks.
    """
    often = _often(F.col("customers"), min_share, visits)
    bought = visits.select(F.explode(F.array_distinct(F.flatten("sequence"))).alias("item"))
    single = bought.groupBy("item").agg(F.count("*").alias("customers")).where(often).orderBy("item").collect()
    items = [row["item"] for row in single]
    last = {(i,): row["customers"] for i, row in enumerate(single)}
    found = []
    while last:
        paths = sorted(last)
        longer = {}
        for row in _followers(visits, items, paths).where(often).collect():
            path = paths[row["path"]]
            longer[*path, row["item"]] = row["customers"]
            names = " > ".join(items[i] for i in (*path, row["item"]))
            found.append((names, row["customers"], row["customers"] / last[path]))
        last = longer
    return visits.sparkSession.createDataFrame(found, "items string, customers bigint, confidence double")


#: Sequences of two items only; longer ones would need a recursive statement for each length.
TWO_ITEM_SEQUENCES_SQL = f"""
WITH v AS (
    SELECT DISTINCT {CUSTOMER_ID_SQL} AS c, order_date AS d, product_name AS item
    FROM diner_purchases p JOIN diner_menu m ON p.product_id = m.product_id WHERE order_date IS NOT NULL
),
firsts AS (SELECT c, item, min(d) AS d FROM v GROUP BY ALL),
lasts AS (SELECT c, item, max(d) AS d FROM v GROUP BY ALL),
alone AS (SELECT item, count(*) AS n FROM firsts GROUP BY item)
SELECT a.item || ' > ' || b.item AS items, count(*) AS customers, count(*) / any_value(n) AS confidence
FROM firsts a JOIN lasts b ON a.c = b.c AND a.d < b.d JOIN alone ON alone.item = a.item
GROUP BY a.item, b.item
HAVING 10 * count(*) >= (SELECT count(DISTINCT c) FROM v)
"""


def added_toppings(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """``items``: the different known topping ids added on each line with any."""
    known = toppings.agg(F.collect_set("topping_id")).scalar()
    return lines.select(F.array_intersect(id_list("extras"), known).alias("items")).where(F.size("items") > 0)


def toppings_added_together(added: DataFrame, toppings: DataFrame, min_share: float = TOPPING_SHARE) -> DataFrame:
    """Sets of toppings that are all added on at least ``min_share`` of the lines with any.

    ``added`` are the lines of ``added_toppings``. A set is left out if a larger one is on
    as many lines: it never occurs without the further topping.
    """
    found = (
        FPGrowth(minSupport=min_share * (1 - 1e-9))
        .fit(added)
        .freqItemsets.select(F.array_sort("items").alias("ids"), F.col("freq").alias("lines"))
    )
    part_of_larger = found.select("ids", "lines", F.explode("ids").alias("other")).select(
        F.array_remove("ids", F.col("other")).alias("ids"), "lines"
    )
    names = toppings.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name")))).scalar()
    return (
        found.where((F.size("ids") > 1) & _often(F.col("lines"), min_share, added))
        .join(part_of_larger, ["ids", "lines"], "left_anti")
        .select("ids", "lines", names.alias("names"))
        .select(
            F.array_join("ids", ", ").alias("topping_ids"),
            F.array_join(F.transform("ids", lambda i: F.col("names")[i]), ", ").alias("topping_names"),
            "lines",
        )
    )
