"""The most similar place name for names that may be misspelt.

Two names of up to L characters with a score of at least `least` differ by at most (1 - least) * L edits, and one edit changes
at most two letter pairs. So the letter pairs of each name are put in one fixed order, and similar names must share one of the
first few: only those are joined, within a state, and only candidates are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 0.8


def letter_pairs(name: Column, least: float = LEAST) -> Column:
    """The letter pairs of a name by which it is indexed; a repeated pair is numbered, a single letter stands alone."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 1, F.lit(1))), lambda i: F.substring(name, i, F.lit(2)))
    numbered = F.transform(
        pairs, lambda pair, i: F.concat(pair, F.size(F.filter(F.slice(pairs, F.lit(1), i + 1), lambda other: other == pair)).cast("string"))
    )
    ordered = F.transform(F.array_sort(F.transform(numbered, lambda p: F.struct(F.xxhash64(p).alias("h"), p.alias("p")))), lambda s: s["p"])
    most_edits = F.floor(F.length(name) * (1 - least) / least + 1e-9).cast("int")
    return F.slice(ordered, F.lit(1), 2 * most_edits + 1)


def most_similar_places(names: DataFrame, places: DataFrame, least: float = LEAST) -> DataFrame:
    """Each distinct (po_office, state_name) of `names` with the most similar place of its state.

    `places` has name, state_name, lat, long, source_rank (smaller wins among equal scores) and match_score. The score is
    1 - edits / length of the longer name, with names trimmed and in lower case. Ties go to the smaller source_rank, then
    the smallest name, the highest match_score, the smallest lat, the smallest long. Without a place that scores `least` or
    more, matched_name, lat, long and score are NULL.
    """
    asked = names.select("po_office", "state_name").distinct().withColumn("own", F.lower(F.trim("po_office")))
    known = places.where(F.trim("name") != "").select(
        F.trim("state_name").alias("state"), F.lower(F.trim("name")).alias("other"), F.trim("name").alias("matched_name"),
        "lat", "long", "source_rank", "match_score",
    )
    left = asked.where("own <> ''").select("own", F.trim("state_name").alias("state")).distinct()
    right = known.select("state", "other").distinct()
    left = left.select("own", "state", F.explode(letter_pairs(F.col("own"), least)).alias("pair"))
    right = right.select("other", "state", F.explode(letter_pairs(F.col("other"), least)).alias("pair"))
    longer = F.greatest(F.length("own"), F.length("other"))
    score = 1 - F.levenshtein("own", "other") / longer
    close = left.join(right, ["state", "pair"]).select("state", "own", "other").distinct().withColumn("score", score)
    ranked = F.struct(
        (-F.col("score")).alias("worse"), "source_rank", "other", (-F.coalesce("match_score", F.lit(0))).alias("weaker"),
        "lat", "long", "matched_name", "score",
    )
    best = close.where(F.col("score") >= least - 1e-12).join(known, ["state", "other"]).groupBy("state", "own").agg(F.min(ranked).alias("best"))
    joined = asked.withColumn("state", F.trim("state_name")).join(best, ["state", "own"], "left")
    return joined.select("po_office", "state_name", "best.matched_name", "best.lat", "best.long", "best.score")


def known_places(office_places: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The gazetteer, then the places of the geocoder that have a position and a known state, as `most_similar_places` takes them."""
    states = office_places.select(F.trim("state_abb").alias("abb"), "state_name").groupBy("abb").agg(F.min("state_name").alias("state_name"))
    name, abb = F.regexp_extract("place", "^(.*), ([^,]*)$", 1), F.trim(F.regexp_extract("place", "^(.*), ([^,]*)$", 2))
    located = geocodes.where("lat is not null and long is not null").withColumns({"name": name, "abb": abb}).join(states, "abb")
    gazetteer = office_places.select(
        F.col("po_office").alias("name"), "state_name", "lat", "long", F.lit(0).alias("source_rank"), F.lit(None).cast("int").alias("match_score")
    )
    return gazetteer.unionByName(located.select("name", "state_name", "lat", "long", F.lit(1).alias("source_rank"), F.col("match_score").cast("int")))
