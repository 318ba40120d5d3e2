"""Keep the nine marts current from newly cleaned rows.

A refresh finds the orders that new rows touch: orders that are new or sent
again, have new lines or returns, or belong to a customer, product or vendor
whose record is new. Their facts are built twice, as they were and as they
are now, and the difference goes into the stored sums (see
``tillwise.operators.mart_sums``) from which the marts follow. Of all other
orders only ids and foreign keys are read, to see whether they are touched.

The sums of a run lie in a folder of their own and count only once the run's
progress is stored, which is its last step. A run that stops earlier is
repeated from the former sums, so no row is lost or counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import dimensional as dm
from tillwise.operators import entities as en
from tillwise.operators import mart_sums as ms
from tillwise.plans.model import MART_COMMENTS, RetailModel
from tillwise.sources.tables import is_stored, materialize, read_stored, read_table, store_table, write_table
from tillwise.streaming.silver import batches_cleaned, read_clean_batches, refresh_silver

PROGRESS = "mart_progress"
_BY_ORDER = ("orders", "transactions", "returns")
#: Tables written at the same time, so that small ones don't wait for each other.
WRITERS = 4


def _write_all(write: Callable[[str], object], names: Iterable[str]) -> None:
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, names))


def _touched_orders(old: dict[str, DataFrame], new: dict[str, DataFrame], before: DataFrame, now: DataFrame) -> DataFrame:
    """The ids of all orders whose facts may differ from the last run's."""
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in dm.CUSTOMER_ATTRS])
    both = now.alias("new").join(before.alias("old"), "customer_id", "left")
    moved = both.where(F.col("old._source_file").isNull() | ~same).select("customer_id")
    ids = [new[entity].select("order_id") for entity in _BY_ORDER]
    for entity, key, changed in (("orders", "customer_id", moved), ("transactions", "product_id", new["products"]), ("orders", "vendor_id", new["vendors"])):
        ids.append(old[entity].join(changed.select(key).distinct(), key, "left_semi").select("order_id"))
    return materialize(reduce(DataFrame.union, ids).distinct(), "touched_orders")


def _sums_of(spark: SparkSession, clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    model = RetailModel(spark, None, clean=clean)
    # The numbers of fact rows are not needed, so they are not given out.
    sales = materialize(model.fact_sales.drop("sales_sk"), "touched_sales")
    returns = materialize(model.fact_returns.drop("return_sk"), "touched_returns")
    bridge = materialize(dm.bridge_return_products(returns, sales), "touched_bridge")
    return ms.partial_sums(sales, returns, bridge, model.dim_customers, model.dim_products, model.dim_vendors)


def _compare(name: str, before: DataFrame, now: DataFrame) -> DataFrame:
    """How many rows of a mart are new, gone, different or as before."""
    keys = ms.MART_KEYS[name]
    side = lambda rows, is_new: rows.select(*keys, F.lit(is_new).alias("_new"), F.struct(*[c for c in now.columns if c not in keys]).alias("_values"))
    rows = side(before, False).union(side(now, True)).groupBy(*keys).agg(
        F.max(F.when(~F.col("_new"), F.col("_values"))).alias("was"), F.max(F.when(F.col("_new"), F.col("_values"))).alias("is")
    )
    was, now_is = F.col("was"), F.col("is")
    both = was.isNotNull() & now_is.isNotNull()
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count_if(was.isNull()).alias("added"),
        F.count_if(now_is.isNull()).alias("removed"),
        F.count_if(both & (was != now_is)).alias("changed"),
        F.count_if(both & was.eqNullSafe(now_is)).alias("unchanged"),
    )


def update_marts(spark: SparkSession, silver_dir: str, marts_dir: str) -> DataFrame:
    """Bring the marts in ``marts_dir`` up to date with the clean tables in ``silver_dir``.

    Returns per mart how many rows were added, removed, changed and left as they were.
    """
    progress = read_stored(spark, marts_dir, PROGRESS).collect() if is_stored(spark, marts_dir, PROGRESS) else []
    done, now = {r.entity: r.batches for r in progress}, batches_cleaned(spark, silver_dir)
    stored = {name: read_stored(spark, marts_dir, name) for name in MART_COMMENTS if is_stored(spark, marts_dir, name)}
    if progress and now == done:
        return reduce(DataFrame.union, [_compare(name, stored[name], stored[name]) for name in MART_COMMENTS])
    old, new = {}, {}
    for recipe in en.ENTITIES:
        first, end = done.get(recipe.entity, 0), now.get(recipe.entity, 0)
        old[recipe.entity] = read_clean_batches(spark, silver_dir, recipe, 0, first)
        new[recipe.entity] = read_clean_batches(spark, silver_dir, recipe, first, end)
    former, run = progress[0].sums if progress else None, uuid.uuid4().hex
    known = read_table(spark, f"{marts_dir}/sums-{former}", "customers") if former else new["customers"].limit(0)
    folder = f"{marts_dir}/sums-{run}"
    write_table(dm.current_customers(known.unionByName(new["customers"])), folder, "customers")
    customers = read_table(spark, folder, "customers")
    if former:
        touched = _touched_orders(old, new, known, customers)
        for entity in _BY_ORDER:
            # Orders are touched as a whole, so their former rows come along.
            old[entity] = materialize(old[entity].join(touched, "order_id", "left_semi"), f"touched_{entity}")
    both = {entity: old[entity].unionByName(new[entity]) for entity in old}
    put_on = _sums_of(spark, both | {"customers": customers})
    taken_off = _sums_of(spark, old | {"customers": known}) if former else {}

    def write_sums(name: str) -> None:
        parts = [(put_on[name], 1)]
        if former:
            parts += [(read_table(spark, f"{marts_dir}/sums-{former}", name), 1), (taken_off[name], -1)]
        write_table(ms.merge_sums(name, parts), folder, name)

    _write_all(write_sums, ms.KEYS)
    marts = ms.marts_from_sums({name: read_table(spark, folder, name) for name in ms.KEYS})
    _write_all(lambda name: store_table(marts[name], marts_dir, name, comment=MART_COMMENTS[name]), MART_COMMENTS)
    rows = [(entity, batches, run) for entity, batches in now.items()]
    store_table(spark.createDataFrame(rows, "entity string, batches int, sums string"), marts_dir, PROGRESS)
    current = {name: read_stored(spark, marts_dir, name) for name in MART_COMMENTS}
    return reduce(DataFrame.union, [_compare(name, stored.get(name, current[name].limit(0)), current[name]) for name in MART_COMMENTS])


def incremental_marts_refresh(spark: SparkSession, bronze: dict[str, str], work_dir: str) -> DataFrame:
    """Clean the bronze files that are new, then update the marts under ``work_dir`` from them.

    ``bronze`` maps raw tables to their folders.
    """
    refresh_silver(spark, bronze, f"{work_dir}/silver", f"{work_dir}/checkpoints/silver")
    return update_marts(spark, f"{work_dir}/silver", f"{work_dir}/metrics")
