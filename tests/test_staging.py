"""Test cleanup of intermediate stage output in the shared directory."""

from pathlib import Path

import pytest

from timegrid.session import get_shared_dir
from timegrid.staging import run_stages, staged


def test_run_stages_keeps_one_intermediate_result_and_cleans_up_on_failure(spark):
    existing_dirs = set(Path(get_shared_dir(spark)).glob("timegrid-*"))
    dir_counts = []

    def count_new_dirs():
        return len(set(Path(get_shared_dir(spark)).glob("timegrid-*")) - existing_dirs)

    def duplicate_rows(df):
        dir_counts.append(count_new_dirs())
        return staged(df, "copy").union(df)

    with pytest.raises(ZeroDivisionError):
        run_stages(
            spark.range(1),
            [duplicate_rows, lambda df: duplicate_rows(df).limit(1 // 0)],
            "result",
        )
    assert count_new_dirs() == 0
    assert run_stages(spark.range(1), [duplicate_rows] * 4, "result").count() == 16
    assert dir_counts == [0, 1, 0, 1, 1, 1] and count_new_dirs() == 1
