"""Tables that a job reads several times are written once, not computed anew for each reading."""

import pytest

from matchlens.jobs import model_jobs


class Stopped(Exception):
    """Ends a job as soon as it has passed on its table."""


@pytest.mark.parametrize("job, module, step, written", [
    ("top_bottom_coefficients", model_jobs.trainers, "linear_coefficients", "/assembled-"),
    ("compact_boosted_run", model_jobs, "correlation_long", "/compact-features-"),
])
def test_steps_read_a_written_table(spark, small_dir, monkeypatch, job, module, step, written):
    def stop(table, *_):
        files = table.inputFiles()
        assert files and all(written in f for f in files)
        raise Stopped

    monkeypatch.setattr(module, step, stop)
    with pytest.raises(Stopped):
        getattr(model_jobs, job)(spark, small_dir)
