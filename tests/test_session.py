"""Working folders depend on the job and its inputs alone."""

import os

from cradle.session import work_path


def test_paths_with_a_scheme_do_not_depend_on_the_current_folder(spark, monkeypatch, tmp_path):
    inputs = ("s3://bucket/tables", "hdfs:/tables", "/local/tables")
    before = [work_path(spark, "job", p, stable=True) for p in inputs]
    monkeypatch.chdir(tmp_path)
    assert [work_path(spark, "job", p, stable=True) for p in inputs] == before
    assert work_path(spark, "job", "tables", stable=True) == work_path(spark, "job", os.path.join(tmp_path, "tables"), stable=True)
