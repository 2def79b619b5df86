from ledgerflow.session import work_path, work_root


def test_work_folder_comes_from_the_session(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(root + "/") and a.endswith("/x")
