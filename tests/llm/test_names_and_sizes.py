"""Columns with the names that operators use themselves, very long texts, and session settings."""

import time

from pyspark.sql import functions as F

from featurelab.llm import queries
from featurelab.llm.html_text import extract_main_text
from featurelab.llm.simhash import near_duplicates, one_of_each_group
from featurelab.llm.url_rules import apply_url_rules
from featurelab.llm.warc import with_revisits
from featurelab.llm.winnowing import contamination

PASSAGE = "the old mill by the river was sold to a painter in spring"


def test_contamination_with_clashing_names(spark):
    rows = [(1, f"once {PASSAGE} and", "mine", 9, "x", -1), (2, "nothing here", "mine", 9, "x", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, n_hit int, hit_items string, mark long")
    items = spark.createDataFrame([(5, PASSAGE, "z")], "item_id long, text string, w string")
    found = {r["doc_id"]: r for r in contamination(docs, items).collect()}
    assert (found[1]["n_hit"], found[1]["hit_items"], found[1]["_row"], found[1]["mark"]) == (13, ["5"], "mine", -1)
    assert (found[2]["n_hit"], found[2]["hit_items"], found[2]["_row"]) == (0, [], "mine")
    assert contamination(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_near_duplicates_keep_clashing_columns(spark):
    docs = spark.createDataFrame([(1, PASSAGE, "a", 1), (2, PASSAGE, "b", 2)], "doc_id long, text string, _row string, cluster int")
    assert [tuple(r) for r in one_of_each_group(docs).collect()] == [(1, PASSAGE, "a", 1)]
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {1}


def test_revisits_with_clashing_names(spark):
    rows = [(1, b"abc", 7, "i", "d"), (2, b"abc", 7, "j", "d"), (None, b"abc", 7, "k", "d"), (3, None, 7, "l", "d")]
    records = spark.createDataFrame(rows, "record_id long, payload binary, refers_to long, _id string, _digest string")
    found = {r["_id"]: (r["refers_to"], r["_digest"]) for r in with_revisits(records).collect()}
    assert found == {"i": (2, "d"), "j": (None, "d"), "k": (2, "d"), "l": (None, "d")}


def test_url_rules_with_clashing_names(spark):
    pages = spark.createDataFrame([("http://a.org/x", 1, 2, "r"), (None, 1, 2, "r")], "url string, host int, _host int, rule string")
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    found = {r["url"]: (r["host"], r["_host"], r["rule"], r["verdict"]) for r in apply_url_rules(pages, rules).collect()}
    assert found == {"http://a.org/x": ("a.org", 2, "org/", "block"), None: ("", 2, None, "allow")}


def test_a_text_that_is_a_benchmark_item_takes_linear_time(spark):
    def seconds(n):
        text = " ".join(f"w{i}" for i in range(n))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.time()
        assert contamination(docs, docs.withColumnRenamed("doc_id", "item_id")).first()["n_hit"] == n
        return time.time() - start

    seconds(1000)
    # Searching the hits for each of them would take sixteen times as long.
    assert seconds(80_000) < 6 * max(seconds(20_000), 1.0)


def test_building_a_query_changes_no_session_setting(spark, scratch):
    spark.createDataFrame([(1, PASSAGE)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    names = [f"spark.sql.execution.arrow.max{kind}PerBatch" for kind in ("Records", "Bytes")]
    before = [spark.conf.get(name) for name in names]
    queries.near_duplicate_groups(spark, scratch).collect()
    extract_main_text(spark.createDataFrame([("<p>x",)], "html string")).collect()
    assert [spark.conf.get(name) for name in names] == before
