from meridian.session import checkpoint_root, output_path, scratch_path, unique_table_name


def test_checkpoint_root_keeps_the_configured_folder(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured
    assert checkpoint_root(spark) == configured
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(configured.rstrip("/"))


def test_outputs_are_run_unique(spark):
    assert output_path(spark, "r") != output_path(spark, "r")
    assert unique_table_name("t") != unique_table_name("t")
