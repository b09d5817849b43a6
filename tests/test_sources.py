"""Tests for extract schema validation, staged views and scratch storage."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import values
from tradelens.plans.warehouse.nightly import warehouse_nightly_run
from tradelens.sources import scratch
from tradelens.sources.extract import SourceSchemaError
from tradelens.sources.views import staged


def test_load_reports_all_schema_errors_before_writing(spark, extract_of, tmp_path):
    extract = extract_of()
    lines = pq.read_table(extract.path("order_lines")).drop_columns(
        ["quantity", "tax_rate"]
    )
    pq.write_table(
        lines.append_column("quantity", pa.array([], pa.string())),
        extract.path("order_lines"),
    )
    with pytest.raises(
        SourceSchemaError,
        match="quantity should be int but is string; .*tax_rate .* missing",
    ):
        warehouse_nightly_run(spark, extract.folder, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_staged_view_is_dropped_on_exit_but_derived_queries_still_run(spark):
    with staged(spark.range(3), "trial_stage") as staged_df:
        result = staged_df.filter("id > 1")
        assert not spark.sql("SHOW VIEWS LIKE 'trial_stage*'").isEmpty()
    assert spark.sql("SHOW VIEWS LIKE 'trial_stage*'").isEmpty()
    assert values(result) == [2]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize_as_parquet(spark.range(1), "trial").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
