from cdplake.session import SCALE_SETTINGS, run_dir, scratch_root, tune


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = scratch_root(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_tune_sets_scale_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SCALE_SETTINGS}
    try:
        tune(spark, shuffle_partitions=8)
        assert all(spark.conf.get(k) == v for k, v in SCALE_SETTINGS.items())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
