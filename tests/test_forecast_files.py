"""From a folder of delivered text files to a saved model, also from the command line."""

from __future__ import annotations

import os

from panelcast import jobs
from panelcast.__main__ import main
from panelcast.plans.model import load_model
from panelcast.schema import REPORT_FIELDS


def report(device: int, day: int) -> str:
    """A made-up report line with 10 viewers and a varying number of good playbacks."""
    values = dict.fromkeys(REPORT_FIELDS, "1") | {
        "device_id": f"D{device}", "record_date": f"202403{day:02d}", "play_users": "10"}
    return "\t".join(values.values())


def test_files_to_model(spark, tmp_path):
    files, out, result = tmp_path / "files", tmp_path / "out", tmp_path / "result"
    (files / "more").mkdir(parents=True)
    lines = [report(device, day) for device in range(20) for day in range(1, 11)]
    (files / "a.tsv").write_text("\t".join(REPORT_FIELDS) + "\n" + "\n".join(lines[:90]) + "\n")
    (files / "more" / "a.tsv").write_text("\r\n".join(lines[90:]) + "\r\n\nshort\tline\n", newline="")
    main(["forecast_from_files", str(files), str(result), "--seed", "7", "--out", str(out)])
    row = spark.read.parquet(str(result)).first()
    # Ten records and a window of seven give three examples a device.
    assert (row["files"], row["reports"], row["quarantined"]) == (2, 200, 1)
    assert row["train_examples"] + row["test_examples"] == 60
    assert row["mae"] is not None and row["mae"] < 1e-9
    assert load_model(str(out / "model")) and spark.read.parquet(os.path.join(out, "reports")).count() == 200


def test_files_without_examples(spark, tmp_path):
    (tmp_path / "one.tsv").write_text(report(1, 1) + "\n")
    found = jobs.forecast_from_files(spark, str(tmp_path)).first()
    assert tuple(found) == (1, 1, 0, 0, 0, None, None)
