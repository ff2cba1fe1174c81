"""The shared folder comes from the session's checkpoint setting."""

from __future__ import annotations

from gridiron.session import scratch_path, shared_dir


def test_shared_dir_follows_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    folder = shared_dir(spark)
    assert folder.replace("file:", "").startswith(configured.replace("file:", ""))
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(folder)
