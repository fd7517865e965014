"""CSV exports: exact values, nulls and a missing file."""

import csv
import os
import tempfile

import pytest

from sensecov.plans.csv_exports import EXPORT_FILES, load_csv_exports
from sensecov.sources.store import StudyStore

# Made-up texts that CSV readers tend to change.
HARD = [" a,b ", 'say "hi"', "C:\\new\\", "two\nlines\r\nand more", "NA", "null", "é😀", "\\", '"', ""]


def write(folder, name, header, rows):
    with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def test_values_come_back_exactly(spark):
    folder, root = tempfile.mkdtemp(), os.path.join(tempfile.mkdtemp(), "store")
    write(folder, "ema_wave1", ["id", "datestamp", "participantCode", "situation_text"], [[i, "2024-05-01 10:00:00", " MC_1", t] for i, t in enumerate(HARD)])
    write(folder, "ema_wave2", ["id", "datestamp", "participantCode", "note"], [[1, "", "MC_1", "x"], [1, "", "MC_1", "X"]])
    write(folder, "participant", ["_id", "nickname", "createdAt", "isActive"], [["ObjectId(a)", "MC_0001", "2024-05-01T10:00:00.123456Z", "true"]])
    write(folder, "participant_variable", ["_id", "participant", "name", "value", "formerVariableValues"], [["v", "ObjectId(a)", "$endOfRehaDay", "5.3.2024", "x" * 10_001]])
    with pytest.raises(Exception, match="dialog_message"):
        load_csv_exports(spark, folder, store=root)
    assert not os.path.exists(root)
    write(folder, "dialog_message", ["_id", "text", "readAt"], [["m", "", ""]])
    assert len(EXPORT_FILES) == len(os.listdir(folder))
    got = {(r.table, r.column): (r.rows, r.filled, r.distinct_values) for r in load_csv_exports(spark, folder, store=root).collect()}
    store = StudyStore(spark, root)
    texts = store.read_snapshot("exports", "ema").filter("wave = 1").orderBy("id").collect()
    assert [r.situation_text for r in texts] == HARD[:-1] + [None]
    assert got["ema", "situation_text"] == (12, 9, 9) and got["ema", "note"] == (12, 2, 2)
    assert got["participant", "createdAt"] == (1, 1, 1) and got["dialog_message", "text"] == (1, 0, 0)
    assert store.read_snapshot("exports", "discharge_dates").count() == 1
    assert len(store.read_snapshot("exports", "participant_variable").first().formerVariableValues) == 10_000
