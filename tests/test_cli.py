import os

from encore.__main__ import jobs, main


def test_cli_lists_and_runs_a_job(spark, scratch, data_root, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "recommend_playlist" in listed and "full_history_load" in listed and listed == sorted(jobs())
    out = f"{scratch}/top"
    assert main(["top_songs_per_listener", os.path.join(data_root, "sf0.001"), out, "--option", "k=3"]) == 0
    top = spark.read.parquet(out)
    assert top.groupBy("listener").count().where("count > 3").count() == 0 and top.count() > 0
