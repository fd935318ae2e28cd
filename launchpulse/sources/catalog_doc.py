"""The category catalog document: a JSON object of category name to ordered id list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_SCHEMA = "category string, category_rank int, app_id bigint"


def catalog_rows(spark: SparkSession, catalog: dict[str, Sequence[int]]) -> DataFrame:
    """Rows of an in-memory catalog, keeping category order and repeated ids."""
    rows = [(cat, rank, int(a)) for rank, (cat, ids) in enumerate(catalog.items(), start=1) for a in ids]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def scan_category_catalog(spark: SparkSession, path: str, default: DataFrame) -> DataFrame:
    """(category, category_rank, app_id) from the document; the default catalog if absent or invalid.

    The rank is the 1-based position of the category key in the object.
    """
    try:
        doc = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return default
    parsed = doc.select(
        F.from_json("value", "map<string, array<bigint>>").alias("m"),
        F.json_object_keys("value").alias("keys"),
    )
    valid = parsed.select((F.col("m").isNotNull() & F.col("keys").isNotNull()).alias("ok")).first()
    if valid is None or not valid["ok"]:
        return default
    per_cat = parsed.select("m", F.posexplode("keys").alias("pos", "category"))
    return per_cat.select(
        "category",
        (F.col("pos") + 1).cast("int").alias("category_rank"),
        F.explode(F.element_at("m", F.col("category"))).alias("app_id"),
    ).select("category", "category_rank", F.col("app_id").cast("bigint"))
