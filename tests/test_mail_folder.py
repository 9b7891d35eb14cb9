"""The watched mail folder: real files, crashes between steps, rewritten and empty mails. All mails are made up for the tests."""

import os
import tempfile

import pytest
from alertscope.streaming import mail_folder
from alertscope.streaming.mail_folder import watch_mail_folder

REPLIES = "request_key string, kind string, reply string, error string"


@pytest.fixture
def place(spark):
    folder = tempfile.mkdtemp(prefix="mails-", dir=spark.conf.get("spark.checkpoint.dir"))
    os.makedirs(f"{folder}/landing")
    return folder


def put(place, **mails):
    for name, body in mails.items():
        with open(f"{place}/landing/{name}.txt", "wb") as file:
            file.write(body)


def watch(spark, place, replies=(), **options):
    backend = spark.createDataFrame([(f"{n}.txt", "operation", reply, None) for n, reply in replies], REPLIES)
    stored = watch_mail_folder(spark, f"{place}/landing", f"{place}/tables", [], backend, **options).collect()
    assert len({r["file_name"] for r in stored}) == len(stored)
    return {r["file_name"].removesuffix(".txt"): (r["disposition"], r["operation"], r["repaired"]) for r in stored}


def lying(place, sub=""):
    return sorted(n.removesuffix(".txt") for n in os.listdir(f"{place}/landing/{sub}") if n.endswith(".txt"))


def test_mails_are_stored_and_filed(spark, place):
    assert watch(spark, place) == {}
    put(place, named=b"GraphQL: fetchCart\r\n", vague=b"Something is slow", broken=b"GraphQL: x \xff\xfe", empty=b"")
    put(place, **{"%5Fhidden": b"GraphQL: fetchHidden\n", "a+b c": b"GraphQL: fetchPlus\n"})
    expected = {
        "named": ("archive", "fetchCart", False), "vague": ("archive", "loadPage", True), "broken": ("failed", None, None),
        "empty": ("archive", "Unknown", False), "_hidden": ("archive", "fetchHidden", False), "a+b c": ("archive", "fetchPlus", False),
    }
    assert watch(spark, place, [("vague", "loadPage")]) == expected
    assert lying(place) == [] and lying(place, "failed") == ["broken"] and len(lying(place, "archive")) == 5
    # a name that comes again replaces its alert
    put(place, named=b"GraphQL: fetchOrder\n", late=b"GraphQL: fetchLate\n")
    expected |= {"named": ("archive", "fetchOrder", False), "late": ("archive", "fetchLate", False)}
    assert watch(spark, place) == expected == watch(spark, place)
    assert lying(place) == []


def test_small_mails_share_tasks_while_the_stream_runs(spark, place, monkeypatch):
    put(place, one=b"GraphQL: getCart", two=b"GraphQL: getQuote")
    store, seen, before = mail_folder.store_mails, [], spark.conf.get(mail_folder.FILE_COST)

    def noted(*args):
        seen.append(spark.conf.get(mail_folder.FILE_COST))
        store(*args)

    monkeypatch.setattr(mail_folder, "store_mails", noted)
    assert set(watch(spark, place)) == {"one", "two"}
    assert seen == [mail_folder.MAIL_COST]
    assert spark.conf.get(mail_folder.FILE_COST) == before
