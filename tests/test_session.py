"""Session helpers: stable folders for checkpoints and stored tables."""

from quarry import session


def test_checkpoint_folder_is_the_configured_one(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.checkpoint_dir(spark) == configured
    # Spark's own RDD checkpoints use a per-application sub-folder of it.
    assert spark.sparkContext.getCheckpointDir().rstrip("/").startswith(("file:" + configured, configured))


def test_table_paths_are_stable_and_fresh_paths_are_new(spark):
    assert session.table_path(spark, "t") == session.table_path(spark, "t")
    assert session.fresh_path(spark, "t") != session.fresh_path(spark, "t")
    assert session.source_tag("/a/b/") == session.source_tag("/a/b")


def test_prepare_pins_utc_and_adaptive_execution(spark):
    session.prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
