def test_cli_runs_a_job(spark, sf_small, tmp_path):
    from spokeshop.__main__ import main

    out = str(tmp_path / "result")
    main(["most_repaired_per_type", sf_small, out])
    written = spark.read.parquet(out)
    assert written.columns == ["bike_type", "bike_code", "manufacturer_id"]
    assert written.count() > 0
