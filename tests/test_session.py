"""Tests for the shared checkpoint directory and concurrent step execution."""

from pathlib import Path
from threading import Event
from unittest import mock
from urllib.parse import urlparse

import pytest

from quotelake.errors import LakeError
from quotelake.operators.payloads import validate_responses
from quotelake.session import (
    ALLOW_REPEATED_JSON_KEYS,
    SHUFFLE_FILE_CLEANUP,
    checkpoint,
    materialize,
    prepare_for_responses,
    run_concurrently,
    shared_folder,
    workspace,
)
from tests.support import make_df, make_response, settings, values


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert values(checkpoint(spark.range(2))) == [(0,), (1,)]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark, "numbers") as materialize_temp:
        temp_df = materialize_temp(spark.range(3).repartition(2))
        retained_df = materialize(temp_df, "numbers")
        temp_files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert temp_files and all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert values(retained_df) == [(0,), (1,), (2,)]
    assert spark.conf.get(SHUFFLE_FILE_CLEANUP) == "false"


def test_parsing_warns_on_unconfigured_session_without_changing_config(spark, caplog):
    responses_df = make_df(
        spark, "market_snapshots", [make_response(1, '[{"id": "a", "id": "b"}]')]
    )
    with settings(spark, {ALLOW_REPEATED_JSON_KEYS: "false"}):
        assert values(validate_responses(responses_df), "verdict") == [("bad_json",)]
        assert "prepare_for_responses" in caplog.text
        prepare_for_responses(spark)
        assert values(validate_responses(responses_df), "verdict") == [("ok",)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    session = mock.Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failure_event, results = Event(), []

    def fail():
        failure_event.set()
        raise LakeError("first")

    def count_after_failure():
        failure_event.wait()
        results.append(spark.range(3).count())

    with pytest.raises(LakeError, match="first"):
        run_concurrently(spark, fail, count_after_failure)
    assert results == [3]
