"""Which known city an unknown city name most likely means."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A name may differ from a city in one of so many characters.
CHARACTERS_PER_EDIT = 5


@F.pandas_udf(T.StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Lower case, without accents and outer white space, with single spaces inside."""

    def plain(name: str) -> str:
        letters = unicodedata.normalize("NFD", name.lower())
        return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())

    return names.map(plain, na_action="ignore")


def match_names(names: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``names`` (with a column ``city``) with the nearest gazetteer city, its country and the distance.

    The distance is the number of inserted, deleted and replaced characters between the plain forms, at most a fifth
    of the name's.  Ties go to the city that comes first in binary order; without a match the three are NULL.

    Names and cities are never all compared.  A name that allows ``k`` edits is cut into ``k + 1`` parts; one of them
    is unchanged in any match, at most ``k`` places away.  So names meet cities by a shared part of a few characters.
    """
    asked = names.select("city", plain_form("city").alias("_plain")).where(F.col("_plain").isNotNull())
    size = F.length("_plain")
    edits = (size / CHARACTERS_PER_EDIT).cast("int")
    parts = F.transform(
        F.sequence(F.lit(0), F.col("_edits")),
        lambda i: F.struct(
            (i * size / (F.col("_edits") + 1)).cast("int").alias("begin"),
            ((i + 1) * size / (F.col("_edits") + 1)).cast("int").alias("end"),
        ),
    )
    cut = asked.withColumn("_edits", edits).withColumn("_part", F.explode(parts))
    sought = cut.select(
        "city", "_plain", "_edits", F.col("_part.begin").alias("_at"),
        F.substring("_plain", F.col("_part.begin") + 1, F.col("_part.end") - F.col("_part.begin")).alias("_text"),
    )

    known = gazetteer.select(F.col("city").alias("matched_city"), "country", plain_form("city").alias("_known"))
    # Parts of a name have at most as many characters as one edit stands for.
    places = F.explode(F.sequence(F.lit(0), F.greatest(F.length("_known") - 1, F.lit(0)))).alias("_place")
    lengths = F.explode(F.sequence(F.lit(1), F.lit(CHARACTERS_PER_EDIT))).alias("_length")
    pieces = (
        known.select("*", places).select("*", lengths)
        .where(F.col("_place") + F.col("_length") <= F.length("_known"))
        .withColumn("_text", F.substring("_known", F.col("_place") + 1, F.col("_length")))
    )
    distance = F.levenshtein("_plain", "_known")
    met = sought.join(pieces, "_text").where(F.abs(F.col("_at") - F.col("_place")) <= F.col("_edits"))
    best = F.min(F.struct(distance.alias("distance"), "matched_city", "country")).alias("_best")
    nearest = met.where(distance <= F.col("_edits")).groupBy(F.col("city").alias("_city")).agg(best)
    return names.join(nearest, names["city"] == nearest["_city"], "left").select(
        *names.columns, "_best.matched_city", "_best.country", F.col("_best.distance").alias("distance")
    )
