from roadlens.session import checkpoint_root, run_folder


def test_scratch_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
