"""How rows arrive for the streams."""

import glob

from storefold.plans import stream_runs
from storefold.session import fresh_folder


def test_landing_files_grow_in_number_with_the_rows(spark):
    folder = fresh_folder(spark, "landing")
    for _ in range(2):
        stream_runs._land(spark.range(60).repartition(6), folder)
    assert len(glob.glob(f"{folder}/part-*")) == 12
    assert spark.read.parquet(folder).count() == 120
