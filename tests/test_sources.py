from pathlib import Path
from types import SimpleNamespace

import pytest

from crosstally.sources.extract import Extract
from crosstally.sources.files import Location
from crosstally.sources.publish import Publication
from crosstally.sources.scratch import materialize_with_count, create_scratch_folder
from tests.support import get_file_mtimes


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    df, row_count = materialize_with_count(spark.range(5))
    assert row_count == df.count() == 5
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_nothing_is_published_when_one_table_fails(spark, output):
    failing_df = spark.range(1).selectExpr("assert_true(id > 0) IS NULL AS passed")
    with pytest.raises(Exception, match="is not true"):
        Publication(Location(spark, output), "both").ensure(
            good=spark.range(3), bad=failing_df
        )
    assert not get_file_mtimes(output)


def test_publish_does_not_overwrite_unrelated_directory(spark, output):
    Path(output, "taken").mkdir()
    Path(output, "taken", "notes.txt").write_text("not ours")
    mtimes_before = get_file_mtimes(output)
    with pytest.raises(FileExistsError):
        Publication(Location(spark, output), "taken").ensure(rows=spark.range(3))
    assert get_file_mtimes(output) == mtimes_before


def test_default_config_does_not_override_explicit_settings(spark, configure):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    configure({conf_key: "false"})
    Extract(spark, "anywhere")
    assert spark.conf.get(conf_key) == "false"
    spark.conf.unset(conf_key)
    Extract(spark, "anywhere")
    assert spark.conf.get(conf_key) == "true"
