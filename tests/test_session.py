from rawlens.session import fresh_dir, shared_dir


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_dir(spark) == configured
    assert spark.sparkContext.getCheckpointDir() is not None


def test_fresh_folders_are_unique_and_below_the_shared_folder(spark):
    a, b = fresh_dir(spark, "work"), fresh_dir(spark, "work")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
