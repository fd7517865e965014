import os
import tempfile

import pytest

from sensecov.sources.raw_folder import check_raw_folder


def make(root, ema=2, exports=6):
    os.makedirs(f"{root}/phone/a1")
    os.makedirs(f"{root}/ema")
    os.makedirs(f"{root}/mongo_export")
    for i in range(ema):
        open(f"{root}/ema/wave{i}.csv", "w").close()
    for i in range(exports):
        open(f"{root}/mongo_export/T{i}.csv", "w").close()


def test_layout_and_counts(spark):
    root = tempfile.mkdtemp(prefix="sensecov-raw-")
    make(root)
    assert check_raw_folder(spark, root, ema_files=2, export_files=6) == {"phone": 1, "ema": 2, "mongo_export": 6}
    with pytest.raises(ValueError):
        check_raw_folder(spark, root, ema_files=3)


def test_missing_subfolder(spark):
    root = tempfile.mkdtemp(prefix="sensecov-raw-")
    os.makedirs(f"{root}/phone")
    with pytest.raises(ValueError, match="ema"):
        check_raw_folder(spark, root)
