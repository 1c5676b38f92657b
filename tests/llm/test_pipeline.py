"""The pipeline's stages, over documents made up for the test."""

import corpus_pipeline


def test_redaction_keeps_all_columns(spark, scratch):
    # The credential is made up for the test.
    rows = [(1, "password = hunter2hunter2", 25, "mine", 7), (2, "plain", 5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, known string, secrets int")
    got = sorted(corpus_pipeline.redact_secrets(spark, docs, scratch).collect())
    assert [tuple(row) for row in got] == [(1, got[0].text, len(got[0].text), "mine", 7), rows[1]] and "hunter2" not in got[0].text
