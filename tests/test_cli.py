from rawlens.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(jobs())
    assert {"profile_report", "csv_scan", "bronze_ingest", "late_drops"} <= listed


def test_runs_a_job(spark, sf0001, capsys):
    assert main(["row_count", sf0001]) == 0
    out = capsys.readouterr().out
    assert "row_count" in out and "250" in out
