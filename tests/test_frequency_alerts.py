"""Frequency alerts: scans per micro-batch, and which row triggers an alert given duplicates, nulls and extreme keys."""

from datetime import datetime

import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.operators.ranking import lookup_rows_by_position
from outskirts.sources.catalog import SCHEMAS
from outskirts.streaming.counts import FrequencyAlerts
from tests.support import to_sorted_tuples, work_done


def make_file_stream(df, base_dir):
    df.write.mode("append").parquet(f"{base_dir}/inbox")
    return df.sparkSession.readStream.schema(df.schema).parquet(f"{base_dir}/inbox")


def test_stored_batch_is_read_twice_and_omits_infrequent_item_counts(spark, tmp_path):
    columns = (
        "id AS seq",
        "1L AS port",
        "if(id % 2 = 0, 0, id) AS item",
        "CAST(NULL AS timestamp_ntz) AS sent_at",
    )
    stream_df = make_file_stream(spark.range(40_000).selectExpr(*columns), tmp_path)
    job = FrequencyAlerts(spark, f"{tmp_path}/job", 40_000, 0.25)
    with work_done(spark) as metrics:
        job.catch_up(stream_df)
    assert to_sorted_tuples(job.result()) == [(1, 0, 10_000, 19_998, None)]
    # The streaming query itself scans the input twice: once to count the rows and once to pass them downstream.
    assert metrics["read"] < 4.1 * 40_000


def test_handles_duplicates_nulls_and_per_port_stream_lengths(spark, tmp_path):
    job = FrequencyAlerts(
        spark,
        f"{tmp_path}/job",
        create_literal_df(spark, "port long, n long", [(1, 4), (2, 6)]),
        0.5,
    )
    large_seq, day = 2**40, datetime(2025, 1, 1)
    batches = [
        [
            (-large_seq, 1, 7, None),
            (2, 1, 8, None),
            (2, 1, 8, None),
            (3, 1, 8, day),
            (4, 2, 7, day),
            (5, 2, 7, day),
        ],
        [
            (6, 1, None, day),
            (7, 1, None, day),
            (8, None, 7, day),
            (9, None, 7, day),
            (10, 3, 7, day),
            (11, 3, 7, day),
        ],
        [
            (large_seq, 1, 7, day),
            (large_seq, 1, 7, day),
            (12, 1, 7, None),
            (13, 1, 8, day),
            (14, 2, 7, day),
            (15, 2, 7, None),
        ],
    ]
    for rows in batches:
        job.catch_up(
            make_file_stream(
                create_literal_df(spark, SCHEMAS["item_stream"], rows), tmp_path
            )
        )
    assert to_sorted_tuples(job.result()) == [
        (1, 7, 2, 12, None),
        (1, 8, 2, 3, day),
        (2, 7, 3, 14, day),
    ]


def test_empty_port_list_produces_no_alerts(spark, tmp_path):
    job = FrequencyAlerts(
        spark, f"{tmp_path}/job", create_literal_df(spark, "port long, n long", []), 0.5
    )
    job.catch_up(
        make_file_stream(
            create_literal_df(spark, SCHEMAS["item_stream"], [(1, 1, 7, None)]),
            tmp_path,
        )
    )
    assert job.result().isEmpty()


@pytest.mark.usefixtures("small_limits")
def test_position_lookup_from_end_handles_full_int64_key_range(spark):
    keys = [2**63 - 1, 2**50, 2**18, 2**18 - 1, 1, 0, -1, -2, -(2**63)]
    df = create_literal_df(spark, "g int, key long", [(1, key) for key in keys])
    positions_df = create_literal_df(
        spark,
        "g int, position long",
        [(1, position) for position in range(-1, len(keys) + 1)],
    )
    assert to_sorted_tuples(
        lookup_rows_by_position(df, ["g"], "key", positions_df, from_end=True),
        "position",
        "key",
    ) == list(enumerate(keys))
