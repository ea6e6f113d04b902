"""Session helpers: scratch folders under the checkpoint root."""

from __future__ import annotations

from eventide.session import checkpoint_root, scratch_dir


def test_scratch_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
