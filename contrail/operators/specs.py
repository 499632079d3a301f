"""Model specifications: from landed maker -> model -> specs JSON to a flat lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPEC_FIELDS = {"max_seats": "int", "max_weight": "int", "max_distance": "int", "engine_type": "string"}
# Variant types that a field of a spec may have in JSON; null counts as missing.
JSON_TYPES = {"int": ("BIGINT", "VOID"), "string": ("STRING", "VOID")}
OBJECT = "map<string,variant>"

LOOKUP_COLUMNS = ["manufacturer", "airplane_model", "max_seats", "max_weight", "max_distance", "engine_type"]


def _is_spec(spec: Column) -> Column:
    """Whether a JSON value is an object whose known fields have their types."""
    fits = F.schema_of_variant(spec).startswith("OBJECT")
    for name, kind in SPEC_FIELDS.items():
        found = F.schema_of_variant(F.try_variant_get(spec, f"$.{name}", "variant"))
        fits &= F.coalesce(found.isin(*JSON_TYPES[kind]), F.lit(True))
    return fits


def flatten_model_specs(df: DataFrame, json_col: str = "record", keep: Sequence[str] = ()) -> DataFrame:
    """One row per (line, maker, model) entry of the JSON spec lines.

    A line counts only as a whole: text that is not one JSON object of that
    shape, for its makers, models and spec fields alike, gives no row.  An
    empty object gives none either; a model mapped to ``{}`` gives one row of
    NULL specs.  ``keep`` passes further columns of the line through.
    """
    # Inside brackets, text after the object makes the whole line invalid.
    line = F.try_parse_json(F.concat(F.lit("["), F.col(json_col), F.lit("]")))
    objects = df.select(*keep, F.try_variant_get(line, "$", "array<variant>").alias("_objects")).where(F.size("_objects") == 1)
    makers = objects.select(*keep, F.try_variant_get(F.col("_objects")[0], "$", OBJECT).alias("_makers"))
    models = makers.select(
        *keep,
        F.transform_values("_makers", lambda _, models: F.try_variant_get(models, "$", OBJECT)).alias("_makers"),
    ).where(
        F.forall(
            F.map_values("_makers"), lambda models: models.isNotNull() & F.forall(F.map_values(models), _is_spec)
        )
    )
    each = models.select(*keep, F.explode("_makers").alias("manufacturer", "_models")).select(
        *keep, "manufacturer", F.explode("_models").alias("airplane_model", "_spec")
    )
    fields = [F.try_variant_get("_spec", f"$.{name}", kind).alias(name) for name, kind in SPEC_FIELDS.items()]
    return each.select("manufacturer", "airplane_model", *fields, *keep)


def lookup_from_flat(df: DataFrame) -> DataFrame:
    """The same six columns from a flat lookup file (for example a CSV seed)."""
    return df.select(
        F.col("manufacturer").cast("string"),
        F.col("airplane_model").cast("string"),
        F.col("max_seats").cast("int"),
        F.col("max_weight").cast("int"),
        F.col("max_distance").cast("int"),
        F.col("engine_type").cast("string"),
    )
