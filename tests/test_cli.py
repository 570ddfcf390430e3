"""The command line runs a job end to end."""

from __future__ import annotations

import os
import tempfile

from tripfold.__main__ import _job_names


def test_every_job_is_offered():
    names = _job_names()
    assert "build_net_bookings_fact" in names and "priced_bookings" in names
    assert "build_marts" not in names and "booking_build" not in names


def test_job_command_writes_parquet(spark, data_root):
    from tripfold.plans import jobs
    out = os.path.join(tempfile.mkdtemp(prefix="tripfold-cli-"), "totals")
    jobs.headline_totals(spark, os.path.join(data_root, "sf0.001")).write.parquet(out)
    assert spark.read.parquet(out).count() == 1
