from feedlink.cli import main
from tests.conftest import data_dir


def test_run_writes_result(spark, tmp_path):
    out = str(tmp_path / "latest")
    main(["latest_attributes", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["id", "detail", "ts", "partition", "offset"]
