"""Test each corpus pipeline stage against a brute-force reference run on the previous stage's output."""

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from outskirts.functions.sql import with_columns
from outskirts.llm.corpus import read_table
from outskirts.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.odd_corpus import read_column_by_id
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
def test_each_stage_produces_expected_output(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    input_df = with_columns(
        read_table(spark, data_dir, "documents"),
        score="'a'",
        spans="'b'",
        ids="'c'",
        size="'d'",
    )
    outputs = [input_df.union(input_df.filter("doc_id % 4 = 0"))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(docs.dtypes == input_df.dtypes for docs in outputs[:-1])
    raw, filtered, deduped, decontaminated, masked = (
        dict(to_sorted_tuples(docs, "doc_id", "text")) for docs in outputs[:-1]
    )

    labels = read_column_by_id(data_dir, "labels", "quality")
    is_correct = [
        (doc_id in filtered) == labels[doc_id]
        for doc_id in raw
        if labels.get(doc_id) is not None
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)
    representative_ids = {
        component for _, _, component in brute_force.near_duplicate_groups(filtered)
    }
    assert to_sorted_tuples(outputs[2], "doc_id", "text") == [
        (doc_id, filtered[doc_id]) for doc_id in sorted(representative_ids)
    ]
    overlaps = brute_force.benchmark_overlap(
        deduped, read_column_by_id(data_dir, "benchmark", "text")
    )
    assert decontaminated == {
        row[0]: deduped[row[0]] for row in overlaps if not row[-1]
    }
    assert (
        len(raw) > len(filtered) > len(deduped) > len(decontaminated)
        and masked != decontaminated
    )

    for doc_id, text, n_chars in to_sorted_tuples(
        outputs[4], "doc_id", "text", "n_chars"
    ):
        assert (text != decontaminated[doc_id]) == bool(
            brute_force.find_pii_spans(decontaminated[doc_id])
        )
        assert not brute_force.find_pii_spans(text) and (
            text is None or n_chars == len(text)
        )
    digests = [
        (i, n, brute_force.sha256(" ".join(map(str, ids))), text)
        for i, ids, n, text in to_sorted_tuples(outputs[5])
    ]
    assert (
        masked.keys() == decontaminated.keys()
        and digests == brute_force.bpe_digests(masked)
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    result = corpus_pipeline.run(spark, empty_corpus_dir)
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result.isEmpty()
    )


def test_masking_requires_only_id_and_text_columns(spark):
    # The email address is synthetic test data.
    docs = spark.sql("SELECT 1L AS doc_id, 'to a@example.com' AS text")
    assert to_sorted_tuples(corpus_pipeline.mask_personal_data(spark, docs, "")) == [
        (1, "to [EMAIL]")
    ]


def test_small_arrow_batch_conf_is_scoped_to_stage_session(spark):
    session, (conf_key,) = spark.newSession(), corpus_pipeline._SMALL_ARROW_BATCH_CONF
    session.conf.set("spark.sql.shuffle.partitions", "3")
    docs = session.sql("SELECT 1L AS doc_id, 'a' AS text")
    stage_conf = corpus_pipeline.tokenize(session, docs.cache(), "").sparkSession.conf
    assert docs.storageLevel.useMemory
    docs.unpersist()
    assert (
        stage_conf.get(conf_key),
        stage_conf.get("spark.sql.shuffle.partitions"),
    ) == ("512k", "3")
    assert (
        session.conf.get(conf_key, None) is None
        and SparkSession.getActiveSession().conf.get(conf_key, None) is None
    )
    session.conf.set(conf_key, "2m")
    assert corpus_pipeline.tokenize(session, docs, "").sparkSession is session
