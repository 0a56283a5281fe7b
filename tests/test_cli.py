from natalis.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("rate_by_year", "train_risk_model", "stream_rate_by_year", "similarity_top_k"):
        assert f"{name}:" in out
    assert "rate_by_year_region" in jobs()


def test_runs_a_job_to_a_file(spark, tables, tmp_path):
    out = str(tmp_path / "rates")
    assert main(["rate_by_year", tables, out, "--format", "parquet"]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["ANO", "births", "rate", "AVG_BAIXO_PESO"]
    assert back.count() > 0
