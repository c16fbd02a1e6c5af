"""Context managers for temporary Spark configuration. The caller owns the SparkSession."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from outskirts.functions.sql import create_literal_df


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of the block, without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def in_own_session(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield `rows` in an isolated copy of their session, with `settings` applied as defaults.

    Queries built on the yielded DataFrame use these settings even if they run after the block exits, and
    other queries are unaffected. If the session already sets every key, `rows` is yielded unchanged.
    """
    spark = rows.sparkSession
    current_conf = rows.sparkSession.conf.getAll
    if current_conf.keys() >= settings.keys():
        yield rows
        return
    isolated_session = spark.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    for key, value in {
        **settings,
        **current_conf,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    # Dropping a view uncaches its plan. A marker column makes the plan distinct, so the caller's cache is preserved.
    rows.withColumn(view_name, lit(view_name)).createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).drop(view_name)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
        # Creating a DataFrame from local data activates its session. The copy may have done so, so reactivate the original.
        create_literal_df(spark, "unused int", [])
