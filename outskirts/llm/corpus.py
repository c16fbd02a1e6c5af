"""Read and deduplicate corpus tables, each stored as `<name>.parquet` in the corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct

from outskirts.functions.sql import aggregate
from outskirts.operators.joins import lookup, store

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It may have columns in addition to those listed in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `(doc_id, good)` row per id whose `quality` labels are all 0 or all 1, ignoring other values."""
    valid_labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    consistent_labels = aggregate(
        valid_labels, ["doc_id"], "min(quality) AS worst", "max(quality) AS best"
    ).filter("worst = best")
    return consistent_labels.selectExpr("doc_id", "best = 1 AS good")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, keeping one row with the greatest `text`. All rows with a null id are kept.

    Only rows with duplicate ids are aggregated, so a table with unique ids is returned unchanged.
    """
    id_counts = aggregate(
        docs.select("doc_id").dropna(), ["doc_id"], "count(*) AS copies"
    )
    duplicate_ids = store(id_counts.filter("copies > 1").select("doc_id"))
    if not duplicate_ids.count:
        return docs
    packed = docs.select(
        "doc_id", coalesce("text", lit("")).alias("text"), struct("*").alias("row")
    )
    deduplicated = aggregate(
        lookup(packed, duplicate_ids, ["doc_id"], "left_semi"),
        ["doc_id"],
        "max_by(row, text) AS row",
    )
    return (
        lookup(packed, duplicate_ids, ["doc_id"], "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
