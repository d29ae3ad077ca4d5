"""What stored builds keep and what a stopped load leaves out; damaged CSV lines (all rows made up)."""

from __future__ import annotations

import datetime as dt
from qrmart import schemas as S
from qrmart.plans import bronze


def test_only_rejected_lines_keep_the_text_of_their_numbers(spark):
    made_up = spark.createDataFrame([("1", "5.0", "a"), ("2", "6.0", "x" * 13)], "stt string, so_tien_tip string, ma_gd string")
    checked = bronze.checked_typed_lines(made_up).orderBy("stt").collect()
    assert [(r["_fits"], r["_text_so_tien_tip"], r[bronze.REASONS]) for r in checked] == [(True, None, []), (False, "6", ["too_long:ma_gd"])]


def _stored(spark, name):
    """Folders of stored intermediate tables of that name."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{spark.sparkContext.getCheckpointDir()}/qrmart-{name}-*")
    return len(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place) or [])
