from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.support import rows
from tickerloom.runtime import materialize, run_concurrently, scratch_scope


def test_scratch_scope_cleans_up_only_its_own_output_on_failure(spark, scratch):
    write = partial(materialize, spark.range(3), "numbers")
    existing_df = write()
    existing_paths = set(scratch.iterdir())
    with pytest.raises(OSError), scratch_scope(spark):
        run_concurrently(spark, [write, write])
        with scratch_scope(spark):
            write()
        assert len(set(scratch.iterdir()) - existing_paths) == 2
        raise OSError("stopped on purpose")
    assert set(scratch.iterdir()) == existing_paths and len(rows(existing_df)) == 3


def test_scratch_scope_preserves_output_of_concurrent_jobs(spark):
    with ThreadPoolExecutor(1) as pool, scratch_scope(spark):
        other_job_df = pool.submit(materialize, spark.range(3), "numbers").result()
    assert len(rows(other_job_df)) == 3
