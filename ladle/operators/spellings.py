"""One name for every spelling of an ingredient.

``Onions``, ``onion`` and ``onion's`` are three texts but one thing. Each text is
reduced to a base form, its lower-case words in the singular, and texts with the
same base form take the name of the most frequent one. A word counts as a plural
only where its singular is written somewhere in the catalogue, so ``molasses``
and ``asparagus`` stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.session import materialize

_WORD = r"[\p{L}\p{Nd}]+"


def _singulars(words: DataFrame) -> DataFrame:
    """``word, singular`` of the words whose singular is a word itself."""
    word = F.col("word")

    def cut(ending: str, put: str = ""):
        return F.when(word.endswith(ending), F.concat(F.expr(f"left(word, length(word) - {len(ending)})"), F.lit(put)))

    tries = words.select("word", F.posexplode(F.array(cut("ies", "y"), cut("es"), cut("s"))).alias("order", "singular"))
    known = tries.join(words.select(F.col("word").alias("singular")), "singular")
    return known.groupBy("word").agg(F.min_by("singular", "order").alias("singular"))


def merge_ingredient_names(items: DataFrame) -> DataFrame:
    """``ingredients, count, merged_name, merged_count`` per different text of ``explode_ingredients``.

    Case, apostrophes, signs and plurals don't tell ingredients apart; accents
    do. ``merged_name`` is the most frequent text of the same ingredient, the
    smaller one of equals, and ``merged_count`` counts all of them. Texts without
    a letter or digit have no row.
    """
    texts = materialize(items.groupBy("ingredients").agg(F.count(F.lit(1)).alias("count")))
    plain = F.regexp_replace(F.lower("ingredients"), "['‘’]", "")
    words = texts.select("ingredients", "count", F.posexplode(F.regexp_extract_all(plain, F.lit(_WORD), F.lit(0))).alias("place", "word"))
    singulars = _singulars(words.select("word").distinct())
    base = F.transform(F.array_sort(F.collect_list(F.struct("place", F.coalesce("singular", "word").alias("word")))), lambda w: w["word"])
    named = materialize(words.join(singulars, "word", "left").groupBy("ingredients", "count").agg(base.alias("base")))
    merged = named.groupBy("base").agg(F.min(F.struct((-F.col("count")).alias("order"), "ingredients"))["ingredients"].alias("merged_name"),
                                       F.sum("count").alias("merged_count"))
    return named.join(merged, "base").select("ingredients", "count", "merged_name", "merged_count")
