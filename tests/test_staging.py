"""Tests that staged results are materialized once, even across failures and reruns."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from treemill.staging import stage, stage_once


def files_exist(uris):
    return {Path(urlparse(uri).path).exists() for uri in uris}


def test_stage_once_cleans_up_only_its_intermediate_files(spark, tmp_path):
    upstream_df = stage(spark.range(5))
    intermediate_files = []

    def compute():
        doubled_df = stage(upstream_df.selectExpr("id * 2 AS id"))
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df

    result_df = stage_once(spark, str(tmp_path), compute)
    downstream_df = stage(result_df)
    assert sorted(row.id for row in downstream_df.collect()) == [0, 2, 4, 6, 8]
    assert files_exist(intermediate_files) == {False}
    assert files_exist(upstream_df.inputFiles() + downstream_df.inputFiles()) == {True}


def test_stage_once_reruns_failed_write_and_reuses_completed_write(spark, tmp_path):
    df = spark.range(8, numPartitions=4)
    failing_df = df.filter("assert_true(id < 7, 'a made-up failure') IS NULL")
    with pytest.raises(PySparkException):
        stage_once(spark, str(tmp_path), lambda: failing_df)
    for input_df in df, failing_df:
        staged_df = stage_once(spark, str(tmp_path), lambda: input_df)
        assert sorted(staged_df.collect()) == df.collect()


def test_empty_result_on_cluster_storage_preserves_schema(spark):
    empty_df = spark.range(0).selectExpr("id", "array(id) AS ids")
    staged_df = stage_once(spark, "viewfs://cluster/data/empty-stage", lambda: empty_df)
    assert staged_df.dtypes == empty_df.dtypes and staged_df.isEmpty()
