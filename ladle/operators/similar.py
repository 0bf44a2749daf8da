"""Recipes with the most similar ingredients, without comparing every pair.

Recipes with the same items share one entry. The index lists all entries in
several random orders of the items: in each, an entry is filed under the item
that comes first in that order, then the second, and so on, so two entries stand
close together with a probability that grows with their similarity. Only entries
in the same block of neighbours are compared. The work grows in proportion to
the number of entries, and a common ingredient does no harm, since in most
orders some other item comes before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.operators.ingredients import recipe_item_sets
from ladle.session import materialize

# More orders or larger blocks find more of the true neighbours, at proportional cost.
ORDERS = 12
BLOCK_ROWS = 1024


def _nearest_in_blocks(n: int, block_rows: int):
    """Compares every entry with its block and gives its ``n`` most similar ones."""
    def compare(entries: pa.Table) -> pa.RecordBatch:
        entries = entries.sort_by("entry")  # equal similarities go to the smaller entry
        # A block may hold the end of one order and the start of the next.
        entries = entries.filter(pa.array(np.diff(entries.column("entry").to_numpy(), prepend=np.iinfo(np.int64).min) != 0))
        items = entries.column("items").combine_chunks()
        codes = items.flatten().dictionary_encode()
        sizes = np.diff(items.offsets.to_numpy())
        held = np.zeros((len(items), len(codes.dictionary)), dtype=np.float32)
        held[np.repeat(np.arange(len(items)), sizes), codes.indices.to_numpy()] = 1
        shared = (held @ held.T).astype(np.float64)
        np.fill_diagonal(shared, 0)
        similarity = shared / (sizes[:, None] + sizes[None, :] - shared)
        nearest = np.argsort(-similarity, axis=1, kind="stable")[:, :n]
        row = np.repeat(np.arange(len(items)), nearest.shape[1])
        value = similarity[row, nearest.ravel()]
        some = value > 0
        entry = entries.column("entry").to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(entry[row[some]]), pa.array(entry[nearest.ravel()[some]]), pa.array(value[some])],
                                          ["entry", "other", "similarity"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, block_rows - rows)
                batch = batch.slice(part.num_rows)
                held.append(part)
                rows += part.num_rows
                if rows == block_rows:
                    yield compare(pa.Table.from_batches(held))
                    held, rows = [], 0
        if rows:
            yield compare(pa.Table.from_batches(held))

    return run


def _nearest_entries(entries: DataFrame, n: int, orders: int, block_rows: int) -> DataFrame:
    """``entry, other, similarity``: up to ``n`` similar entries for each one."""
    filed = entries.select("entry", "items", F.explode(F.sequence(F.lit(1), F.lit(orders))).alias("_order"))
    place = F.array_sort(F.transform("items", lambda item: F.xxhash64(item, F.col("_order"))))
    filed = (filed.withColumn("_place", place).repartitionByRange("_order", "_place")
             .sortWithinPartitions("_order", "_place").select("entry", "items"))
    near = filed.mapInArrow(_nearest_in_blocks(n, block_rows), "entry long, other long, similarity double").distinct()
    best = Window.partitionBy("entry").orderBy(F.desc("similarity"), "other")
    return near.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= n).drop("_n")


def similar_recipes(recipes: DataFrame, n: int = 10, orders: int = ORDERS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``recipe_id, rank, similar_recipe_id, similarity``: up to ``n`` similar recipes for each.

    Similarity is the share of common items among all different items of both
    recipes; staples and units don't count. The value is exact, the choice is
    approximate. Ties go to the smaller id. Recipes without items, and those that
    share none with any other, have no row.
    """
    sets = materialize(recipe_item_sets(recipes.where("recipe_id is not null")))
    # An entry stands for all recipes with the same items; its n + 1 smallest ids are enough.
    by_id = Window.partitionBy("items").orderBy("recipe_id")
    members = materialize(sets.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= n + 1)
                          .groupBy("items").agg(F.array_sort(F.collect_list("recipe_id")).alias("ids"))
                          .withColumn("entry", F.col("ids")[0]))
    near = _nearest_entries(members, n, orders, block_rows)
    others = near.join(members.select(F.col("entry").alias("other"), "ids"), "other").select("entry", "similarity", "ids")
    own = members.select("entry", F.lit(1.0).alias("similarity"), "ids")
    # Sorted by falling similarity, then id; one spare, as a recipe may find itself.
    found = (others.unionByName(own).select("entry", F.explode("ids").alias("id"), "similarity")
             .groupBy("entry").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("order"), "id"))), 1, n + 1)
                                   .alias("found")))
    answers = members.join(found, "entry").select("items", "found")
    listed = F.slice(F.filter("found", lambda f: f["id"] != F.col("recipe_id")), 1, n)
    return (sets.join(answers, "items").select("recipe_id", F.posexplode(listed).alias("rank", "_f"))
            .select("recipe_id", (F.col("rank") + 1).alias("rank"), F.col("_f.id").alias("similar_recipe_id"),
                    (-F.col("_f.order")).alias("similarity")))
