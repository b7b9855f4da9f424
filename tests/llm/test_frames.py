"""Test that operators clean up intermediate files and leave the session config unchanged."""

import os
from urllib.parse import urlparse

from shiftledger.llm.frames import store, stores_result


def test_operator_deletes_intermediate_files_and_keeps_result(spark):
    original_conf = spark.conf.getAll
    intermediate_paths = []

    @stores_result
    def duplicate_rows(df):
        stored = store(df.repartition(2))
        intermediate_paths.extend(urlparse(file).path for file in stored.inputFiles())
        return stored.union(stored)

    assert duplicate_rows(spark.range(5)).count() == 10
    assert intermediate_paths and not any(map(os.path.exists, intermediate_paths))
    assert spark.conf.getAll == original_conf
