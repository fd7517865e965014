"""People erased from a store, against a row-by-row version over the stored rows."""

import re
import tempfile
import unicodedata
from collections import Counter

from sensecov.config import ALL_TABLES
from sensecov.operators.erasure import inactive_people, owners_of, without_erased
from sensecov.plans import ingest as I
from sensecov.plans.erasure import EXPORTS, erase_participants, erase_people
from sensecov.session import prepare
from sensecov.sources.store import StudyStore


def scratch():
    return tempfile.mkdtemp(prefix="sensecov-erasure-") + "/store"


def person(code):
    found = re.match(r"(MC_|BMC_)[0-9]{4}", unicodedata.normalize("NFKC", code or "").lstrip().upper())
    return found and found[0]


def bare(account):
    return account and account.replace("ObjectId(", "").replace(")", "")


def rows_of(store, table):
    found = store.read_snapshot("exports", EXPORTS[table]) if table in EXPORTS else store.read_table(table)
    return [r.asDict() for r in found.collect()]


def test_people_and_accounts_are_found_by_any_spelling(spark):
    accounts = [("ObjectId(a)", "MC_0001_a", False), ("b", " mc_000¹", True), ("c", "MC_0002", True), ("d", "test", False), ("e", None, False), ("c", "MC_0001", None)]
    participant = spark.createDataFrame(accounts, "_id string, nickname string, isActive boolean")
    people = inactive_people(participant)
    assert [r.person for r in people.collect()] == ["MC_0001"]
    erased = owners_of(people, participant)
    assert {r.erased_owner for r in erased.collect()} == {"MC_0001", "a", "b", "c"}
    surveys = spark.createDataFrame([("MC_0001_x",), ("mc_0001",), ("MC_0002",), (None,), (None,)], "participantCode string")
    assert Counter(r[0] for r in without_erased(surveys, "ema", erased).collect()) == {"MC_0002": 1, None: 2}


def test_erased_people_are_gone_and_stay_away(spark, small):
    old, new = StudyStore(spark, scratch()), StudyStore(spark, scratch())
    counts = {r.table: (r.rows, r.erased) for r in erase_participants(spark, small, store=old.root, target=new.root).collect()}
    assert set(counts) == {*ALL_TABLES, *EXPORTS}

    participant = rows_of(old, "participant")
    people = {person(r["nickname"]) for r in participant if r["isActive"] is False} - {None}
    accounts = {bare(r["_id"]) for r in participant if person(r["nickname"]) in people}
    assert people and accounts
    owner = {
        "EMA": lambda r: person(r["participantCode"]) in people,
        "participant": lambda r: bare(r["_id"]) in accounts,
        "participant_variable": lambda r: bare(r["participant"]) in accounts,
        "dialog_message": lambda r: bare(r["participant"]) in accounts,
    }
    left = {}
    for table in counts:
        gone = owner.get(table, lambda r: r["user_id"] in accounts)
        before = rows_of(old, table)
        left[table] = Counter(repr(sorted(r.items())) for r in before if not gone(r))
        assert Counter(repr(sorted(r.items())) for r in rows_of(new, table)) == left[table]
        assert counts[table] == (len(before), len(before) - left[table].total())
    assert sum(erased for _, erased in counts.values()) > 0

    # The same logs and exports again, also as if no file had been read, bring nobody back.
    I.ingest_phone_logs(spark, small, store=new.root)
    I.load_ema_table(spark, small, store=new.root)
    I.load_coaching_exports(spark, small, store=new.root)
    assert all(len(rows_of(new, table)) == left[table].total() for table in counts)
    I.ingest_batch(new, I.log_envelope(I.StudyInputs(spark, small)), new.next_batch_id(), tables=["LOCATION", "DEVICE_INFO"], only_pending=False)
    assert not any(r["user_id"] in accounts for table in ("LOCATION", "DEVICE_INFO") for r in rows_of(new, table))

    # A second erasure of the same people finds nothing.
    everyone = spark.createDataFrame([(p,) for p in people], "person string")
    again = erase_people(new, everyone, StudyStore(spark, scratch()))
    assert {r.erased for r in again.collect()} == {0}


def test_stores_are_copied_without_sorting_rows_by_batch(spark):
    assert int(prepare(spark).conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0
