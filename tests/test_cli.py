"""The command-line entry: listing jobs and running one into a folder."""

import os

from glyphline.__main__ import jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"checkpoint_sweep", "run_summary", "prepare_training_table", "stream_accuracy_windows"} <= listed
    assert listed == set(jobs())


def test_runs_a_job_into_a_folder(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    out = str(tmp_path / "summary")
    main(["run_summary", folder, "--out", out])
    from glyphline.plans.recognition import run_summary
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == \
        sorted(map(tuple, run_summary(spark, folder).collect()))
