"""Session helpers: shared scratch folders under the checkpoint root, table access."""

import os

from textflow.session import list_names, path_exists, scratch_dir, shared_root, table_path


def test_scratch_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    local = a[5:] if a.startswith("file:") else a
    assert os.path.isdir(local) and path_exists(spark, a)


def test_table_paths_and_listing(spark, sf01):
    assert table_path("/x/y/", "wire_messages") == "/x/y/wire_messages.parquet"
    assert "wire_messages.parquet" in list_names(spark, sf01)
    assert list_names(spark, sf01 + "/no-such-folder") == []
