"""The shared work folder comes from the session's checkpoint setting."""

from edpanel.session import checkpoint_root, new_work_dir


def test_work_folders_live_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
