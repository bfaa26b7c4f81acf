"""The command line on files made up for the test."""

from __future__ import annotations

import pytest

from adlens.__main__ import main


def test_text_logs_become_parquet_once(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "hour.txt").write_text(",".join(["7"] * 85) + "\nshort,line\n")
    target = f"{tmp_path}/out"
    main(["ingest-text", f"{tmp_path}/logs", target])
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(Exception, match="exists"):
        main(["ingest-text", f"{tmp_path}/logs", target])
