"""A large extract in parts must not end up in files that one task has to read whole."""

from tillwise.sources import extracts


def test_parts_of_an_extract_stay_small(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(extracts, "ROWS_A_FILE", 10)
    table = spark.range(0, 35, 1, 1).selectExpr("concat('a\n', id) as text")
    for single_file, files in ((False, 4), (True, 1)):
        path = extracts.export_tables({"t": table}, f"{scratch_dir}/{single_file}", single_file=single_file)["t"]
        found = extracts.read_extract(spark, path)
        assert len(found.inputFiles()) == files
        assert sorted(r.text for r in found.collect()) == sorted(f"a\n{i}" for i in range(35))
