"""Hand-written cases for payload parsing, time zones, codes and day runs."""

import datetime as dt

from pyspark.sql import functions as F

from sensecov.functions import payloads as P
from sensecov.functions.timeconv import local_day, local_wallclock, seconds_to_instant
from sensecov.operators import coverage, participants


def one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_repair_closes_cut_objects_and_rejects_the_rest(spark):
    out = one_col(spark, ['{"a":"b"', '{"a":"b', '{"a":1', '{"a":', '{"a":1}', '{"a":1}xyz', None], P.repair_outcome)
    assert [(r.status, r.payload) for r in out] == [
        ("repaired", '{"a":"b"}'),
        ("repaired", '{"a":"b"}'),
        ("repaired", '{"a":1}'),
        ("malformed", None),
        ("ok", '{"a":1}'),
        ("malformed", None),
        ("undecodable", None),
    ]


def test_strict_objects(spark):
    got = one_col(spark, ['{"a":1}', " {\"a\":[1,2]} ", "{'a':1}", '{"a":NaN}', "[1]", "1", '{"a":1},{"b":2}'], P.json_object)
    assert got == [{"a": "1"}, {"a": "[1,2]"}, None, None, None, None, None]


def test_invalid_utf8_is_null_and_flagged(spark):
    df = spark.createDataFrame([(bytearray(b'{"a":1}'),), (bytearray(b"\xff\xfe"),), (None,)], "d binary")
    rows = df.select(P.utf8_text(F.col("d")).alias("t"), P.utf8_valid(F.col("d")).alias("ok")).collect()
    assert [(r.t, r.ok) for r in rows] == [('{"a":1}', True), (None, False), (None, None)]


def test_literal_lists(spark):
    # Made-up call-log dumps in the app's single-quoted literal form.
    texts = [
        "[{'number': 'h1', 'type': 3, 'date': 1704100000000, 'duration': None}]",
        "[{'a': 'None', 'b': True, 'c': \"it's\"}]",
        "[]",
        "[{'a': null}]",
        "[{'a': 1}",
    ]
    got = one_col(spark, texts, P.literal_list)
    assert got[0] == [{"number": "h1", "type": "3", "date": "1704100000000", "duration": None}]
    assert got[1] == [{"a": "None", "b": "true", "c": "it's"}]
    assert got[2] == []
    assert got[3] is None and got[4] is None


def test_scalars_and_numbers(spark):
    assert one_col(spark, ["1", '"x"', "{}", "[1]", "junk"], P.json_scalar_text)[:2] == ["1", "x"]
    assert one_col(spark, ["1", '"x"', "{}", "[1]", "junk", "null"], P.is_json_scalar) == [True, True, False, False, False, True]
    assert one_col(spark, ["0", "1.5", '"1"', "1x"], P.json_number) == [0.0, 1.5, None, None]


def test_numeric_conversions(spark):
    assert one_col(spark, ["87.6", "-2.5", "200", None], lambda c: P.as_rounded(c, "tinyint")) == [88, -3, None, None]
    assert one_col(spark, ["12", "12.7", "x"], P.as_int) == [12, 12, None]
    assert one_col(spark, ["1.0", "0", "0.0", "x", None], P.as_flag) == [True, False, False, None, None]


def test_android_account_from_file_name(spark):
    got = one_col(spark, ["phone/a1/1710163200000_a1.dbr", "x/y/no_underscore_here.dbr", "plain.dbr"], P.android_account)
    assert got == ["a1", "underscore_here", None]


def test_zurich_days_and_wall_clock(spark):
    df = spark.createDataFrame([(1704151800.0,), (1698539400.0,), (1698543000.0,)], "e double")
    ts = seconds_to_instant(F.col("e"))
    rows = df.select(local_day(ts, "Europe/Zurich").alias("d"), local_wallclock(ts, "Europe/Zurich").alias("w")).collect()
    assert rows[0].d == dt.date(2024, 1, 2)
    # Two instants an hour apart share a wall-clock time when clocks go back.
    assert rows[1].w == rows[2].w == dt.datetime(2023, 10, 29, 2, 30)


def test_epochs_round_to_the_microsecond(spark):
    df = spark.createDataFrame([(1709835471.859,)], "e double")
    assert df.select(F.unix_micros(seconds_to_instant(F.col("e")))).first()[0] == 1709835471859000


def test_code_harmonisation(spark):
    rows = [("ObjectId(u1)", n) for n in ["MC_1001_a", "BMC_0007", "MC_12345", "MC_12", "mc_1001", " MC_1001", None]]
    df = spark.createDataFrame(rows, "_id string, nickname string")
    got = {r.part_code: (r.part_code_harm, r.is_participant, r.user_id) for r in participants.harmonize_participants(df).collect()}
    assert got["MC_1001_a"] == ("MC_1001", True, "u1")
    assert got["BMC_0007"][0] == "BMC_0007" and got["MC_12345"][0] == "MC_1234"
    assert got["MC_12"] == (None, False, "u1") and got["mc_1001"][0] is None and got[" MC_1001"][0] is None
    assert got[None] == (None, None, "u1")


def test_day_runs(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 2, 3, 5, 7, 8)]
    df = spark.createDataFrame([("k", d) for d in days], "key string, day date")
    got = sorted((r.first_day.day, r.last_day.day) for r in coverage.day_runs(df, ["key"]).collect())
    assert got == [(1, 3), (5, 5), (7, 8)]


def test_discharge_dates(spark):
    vals = ["5.3.2024", "05.03.2024", "2024-03-05", "", " 5.3.2024 ", "31.2.2024"]
    df = spark.createDataFrame([(f"v{i}", "ObjectId(u1)", "$endOfRehaDay", v) for i, v in enumerate(vals)] + [("w", "ObjectId(u1)", "$other", "5.3.2024")], "_id string, participant string, name string, value string")
    got = {r._id: r.ema_start for r in participants.discharge_dates(df).collect()}
    assert got == {"v0": dt.date(2024, 3, 5), "v1": dt.date(2024, 3, 5), "v2": None, "v3": None, "v4": None, "v5": None}


def test_second_survey_row_starts_the_window(spark):
    surveys = spark.createDataFrame(
        [("C1", dt.datetime(2024, 1, 1, 9)), ("C1", dt.datetime(2024, 1, 1, 18)), ("C1", dt.datetime(2024, 1, 5)), ("C2", dt.datetime(2024, 1, 1))],
        "participantCode string, datestamp timestamp_ntz",
    )
    harm = spark.createDataFrame([("C1", "MC_0001", "u1", True), ("C2", "MC_0002", "u2", True)], "part_code string, part_code_harm string, user_id string, is_participant boolean")
    got = {r.user_id: (r.start_date, r.end_date) for r in participants.study_windows(harm, surveys).collect()}
    assert got == {"u1": (dt.date(2024, 1, 1), dt.date(2024, 1, 28)), "u2": (None, None)}


def test_odd_payload_texts(spark):
    # Deliberately damaged and oversized texts, made up for the test.
    long = "x" * 100_000
    rows = [('{"a":1}]',), ('{"a":1}',), ("[{'a': '" + long + "'}]",), ("[{'a': 'C:\\\\xfoo'}]",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(P.json_object(F.col("t")).alias("o"), P.literal_list(F.col("t")).alias("l")).collect()
    assert got[0].o is None and got[1].o == {"a": "1"}
    assert got[2].l == [{"a": long}] and got[3].l == [{"a": "C:\\xfoo"}]
    flags = spark.createDataFrame([("NaN",), ("1d",), ("0",), ("2.5",)], "t string").select(P.as_flag(F.col("t")).alias("f")).collect()
    assert [r.f for r in flags] == [None, None, False, True]


def test_numbers_keep_their_text(spark):
    texts = ['{"a":1.50,"b":1696090012.123,"c":"2.50","d":{"e":[-0.10,"x1.0"]},"f":1E5}', '{"{k":"[1.0]","s":"a\\"{1"}', '{"a":01}', "{1:2}", '{"a":1 2}']
    got = one_col(spark, texts, lambda t: P.unmarked(P.json_object(P.marked(t))))
    assert got[0] == {"a": "1.50", "b": "1696090012.123", "c": "2.50", "d": '{"e":[-0.10,"x1.0"]}', "f": "1E5"}
    assert got[1] == {"{k": "[1.0]", "s": 'a"{1'}
    assert got[2:] == [None, None, None]
    assert one_col(spark, ["1.50", ' 1696090012.123 ', '"1.50"', "null"], P.json_scalar_text) == ["1.50", "1696090012.123", "1.50", None]
    assert one_col(spark, ["[{'a': 1.50, 'b': '[1.0'}]"], lambda t: P.literal_list(t, number_text=True)) == [[{"a": "1.50", "b": "[1.0"}]]


def test_only_real_lists_are_unpacked(spark):
    texts = ['{"k":[{"a":1.0},"{\\"a\\":1}",5]}', '{"k":"[1,2]"}', '{"k":[]}', '{"k":3}']

    def elements(t):
        return F.transform(P.first_value_list(P.json_object(P.marked(t))), P.element_object)

    assert one_col(spark, texts, elements) == [[{"a": "1.0"}, None, None], None, [], None]


def test_scalars_behind_white_space(spark):
    texts = {' "a"': True, "\n1": True, "\t\r\n{}": False, '\n[1]': False, " {}": False, "null ": True, "1 2": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", P.is_json_scalar(F.col("t")).alias("s")).collect()
    assert {r.t: r.s for r in rows} == texts


def test_lists_of_objects_read_at_once_equal_their_elements(spark):
    # Made-up payloads: plain objects, other elements, strings that look like lists, repeated keys, long numbers.
    texts = [
        '{"a": [{"x": 1.50, "y": "b"}, {"x": null}]}',
        '{"a": []}',
        '{"a": [{}]}',
        '{"a": [{"x": 1}, 2, "t", null, [3]]}',
        '{"a": [null]}',
        '{"a": [{"x": "[1]", "y": "{}"}]}',
        '{"a": [{"x": 1, "x": 2, "y": {"z": [1, "q"]}}]}',
        '{"a": [{"x": 12345678901234567890123, "y": 1e400, "z": 0.1000000000000000055, "w": -0.0}]}',
        '{"a": "[{}]"}',
        '{"a": 5}',
        "{}",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(P.json_object(P.marked_strings(F.col("t"))).alias("o"))
    rows = df.select(
        P.first_value_objects(F.col("o")).alias("at_once"),
        F.transform(P.first_value_list(F.col("o")), P.element_object).alias("each"),
    ).collect()
    assert [r.at_once for r in rows] == [r.each for r in rows]
    assert rows[0].at_once == [{"x": "1.5", "y": "b"}, {"x": None}] and rows[3].at_once[1:] == [None] * 4
