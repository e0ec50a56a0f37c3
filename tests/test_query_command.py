from playmart import query


def test_lists_all_queries_with_descriptions_when_name_is_omitted(capsys):
    query.main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(query.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_named_query_writes_result_to_parquet(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(query, "build_session", lambda _master: spark)
    query.main(
        ["plays_by_weekday_hour", "--data", awkward_dir, "--out", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 168
