"""Streams equal their batch counterparts, also across a restart; sinks
round-trip what they write."""

import os
import re
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditflow.plans import jobs, stored, topic

from conftest import rows_of

DECISION_COLS = ["partition", "offset", "proc_time", "ID", "Outstanding_Debt", "Credit_Mix",
                 "Num_Credit_Card", "Interest_Rate", "Decision"]


def _dir(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="module")
def topic_copy():
    """A private folder holding only the message table, so a test can add
    a second file to it as a later arrival."""
    d = tempfile.mkdtemp(prefix="topic-")
    shutil.copy(os.path.join(_dir("odd"), "loan_messages.parquet"), d)
    return d


@pytest.fixture(scope="module")
def batch_decisions(spark):
    return Counter(rows_of(topic.scored_decisions(spark, _dir("odd")), DECISION_COLS))


def test_documents_job_writes_every_row(spark):
    job = tempfile.mkdtemp(prefix="job-")
    manifest = jobs.write_contract_documents(spark, _dir("sf0.001"), job_dir=job).collect()
    assert manifest and all(os.path.isfile(m["path"]) for m in manifest)
    assert all(os.path.realpath(m["path"]).startswith(os.path.realpath(job)) for m in manifest)


def test_compaction_keeps_rows(spark):
    d = _dir("odd")
    job = tempfile.mkdtemp(prefix="job-")
    out = jobs.compact_decision_log(spark, d, job_dir=job)
    cols = ["proc_time", "ID", "Outstanding_Debt", "Credit_Mix", "Num_Credit_Card", "Interest_Rate", "Decision"]
    assert Counter(rows_of(out, cols)) == Counter(rows_of(spark.read.parquet(f"{d}/decision_log.parquet"), cols))
    assert len(out.inputFiles()) == 1


def test_learned_tree_quality(spark):
    d = _dir("sf0.01")
    model = tempfile.mkdtemp(prefix="model-") + "/tree"
    t = jobs.train_credit_tree(spark, d, model_dir=model)
    total = t.count()
    assert total > 0 and t.where("stored_class = predicted_class").count() >= 0.9 * total
    s = jobs.score_with_trained_tree(spark, d, model_dir=model)
    assert s.where("predicted_class = fixed_class").count() >= 0.9 * s.count()


def test_custom_scorer_agrees_with_tree(spark):
    d = _dir("odd")
    job = tempfile.mkdtemp(prefix="job-")
    got = Counter(rows_of(jobs.custom_scorer(spark, d, job_dir=job)))
    want = Counter(rows_of(topic.scored_decisions(spark, d), ["partition", "offset", "Decision"]))
    assert got == want
    assert spark.read.parquet(f"{job}/rejects").count() == topic.message_rejects(spark, d).count()


@pytest.fixture(scope="module")
def topic_in_parts(spark):
    """The odd topic as five part files cut by record time, plus the name
    lookup, so a stream reads it in five micro-batches."""
    d = tempfile.mkdtemp(prefix="parts-")
    m = spark.read.parquet(os.path.join(_dir("odd"), "loan_messages.parquet"))
    secs = m.withColumn("s", F.unix_micros("timestamp"))
    bounds = secs.approxQuantile("s", [0.2, 0.4, 0.6, 0.8], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    for i in range(5):
        part = secs.where((F.col("s") > edges[i]) & (F.col("s") <= edges[i + 1])).drop("s")
        part.coalesce(1).write.parquet(f"{d}/tmp{i}")
        src = [f for f in os.listdir(f"{d}/tmp{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{d}/loan_messages.parquet", exist_ok=True)
        shutil.copy(f"{d}/tmp{i}/{src}", f"{d}/loan_messages.parquet/part-{i}.parquet")
        os.utime(f"{d}/loan_messages.parquet/part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    shutil.copy(os.path.join(_dir("odd"), "borrower_names.parquet"), d)
    return d


def test_replayed_files_score_like_the_files(spark):
    d = _dir("sf0.001")
    job = tempfile.mkdtemp(prefix="job-")
    want = jobs.score_application_files(spark, d)
    for _ in range(2):  # the second run resumes and finds nothing new
        scored = jobs.score_replayed_files(spark, d, job_dir=job)
        assert scored.columns == want.columns and Counter(rows_of(scored)) == Counter(rows_of(want))


def test_documents_under_file_uri_stay_in_place(spark):
    from creditflow.sinks.documents import opened, write_documents
    root = tempfile.mkdtemp(prefix="docs-")
    rows = stored.contract_rows(spark, _dir("sf0.001")).limit(3)
    for uri in ("file:" + root, "file://" + root, root):
        manifest = write_documents(rows, uri).collect()
        assert manifest and all(m["path"].startswith(root) and os.path.isfile(m["path"]) for m in manifest)
    with pytest.raises(ValueError, match="nosuchstore"):
        opened("nosuchstore://bucket/x")


def test_contract_documents_hold_logo_and_signature(spark):
    done = jobs.write_contract_documents(spark, _dir("sf0.001")).where("status = 'written'").collect()
    assert done
    page = open(done[0]["path"], encoding="utf-8").read()
    assert page.count("data:image/svg+xml;base64,") == 2 and 'alt="logo"' in page and 'alt="signature"' in page


def test_table_is_readable_during_compaction_and_keeps_late_files(spark, monkeypatch):
    from creditflow.operators import compaction
    folder = tempfile.mkdtemp(prefix="table-") + "/log"
    spark.range(1000).repartition(20).write.option("path", folder).saveAsTable("compacted_log")
    switched, counts = spark.sql, []

    def sql(text):
        counts.append(spark.table("compacted_log").count())
        if text.startswith("ALTER"):
            result = switched(text)
            spark.range(2000, 2010).write.mode("append").parquet(folder)  # a writer that still has the old location
            return result
        if not counts[1:]:
            spark.range(1000, 1010).write.mode("append").parquet(folder)
        return switched(text)

    monkeypatch.setattr(spark, "sql", sql)
    old = compaction.compact_table(spark, "compacted_log")
    assert old.endswith("/log") and set(counts) <= {1000, 1010}
    table = spark.table("compacted_log")
    assert table.count() == table.distinct().count() == 1020
    assert len(table.inputFiles()) < 20


def test_parquet_folder_scan_is_not_recursive(spark):
    from creditflow.sources.tables import scan_parquet_dir
    folder = tempfile.mkdtemp(prefix="log-")
    log = spark.read.parquet(os.path.join(_dir("sf0.001"), "decision_log.parquet")).drop("log_file")
    log.coalesce(2).write.mode("append").parquet(folder)
    log.limit(5).write.parquet(os.path.join(folder, "older", "x=1"))
    open(os.path.join(folder, "notes.txt"), "w").write("not data")
    got = scan_parquet_dir(spark, folder)
    assert got.count() == log.count() and "x" not in got.columns
    assert got.select("log_file").distinct().count() >= 1


def test_pages_hold_text_and_both_images(spark):
    from base64 import b64encode

    from creditflow.sinks.documents import page_renderer, write_documents
    # Made-up contract and image bytes.
    rows = spark.createDataFrame([("1", "umowy/1.html", "Umowa\n<Żółć> & syn")],
                                 "ID string, file_name string, contract_text string")
    done = write_documents(rows, tempfile.mkdtemp(prefix="docs-"), page_renderer, b"logo", b"signed").first()
    with open(done["path"], encoding="utf-8") as page:
        text = page.read()
    assert "&lt;Żółć&gt; &amp; syn" in text
    assert all(b64encode(image).decode() in text for image in (b"logo", b"signed"))


def test_learned_tree_takes_any_number_of_mixes(spark):
    from creditflow.operators import model
    # Made-up log: 10,000 spellings, half of them always refused.
    log = spark.range(20_000).selectExpr(
        "cast(id as float) Outstanding_Debt", "concat('mix', id % 10000) Credit_Mix", "3 Num_Credit_Card",
        "5 Interest_Rate", "array(if(id % 2 = 0, 'Poor', 'Good'), '') Decision")
    rows = model.training_rows(log)
    mixes = model.mix_shares(rows)
    out = model.predict(model.fit_tree(rows, mixes), mixes, rows)
    assert out.where("predicted_class = stored_class").count() >= 0.9 * 20_000


def test_documents_skip_unusable_rows(spark):
    from creditflow.sinks.documents import write_documents
    root = tempfile.mkdtemp(prefix="docs-")
    # Made-up rows: one good, one without a file name, one escaping the folder.
    rows = spark.createDataFrame([("1", "umowy/1_umowa.pdf", "text"), ("2", None, "text"),
                                  ("3", "../outside.pdf", "text")], "ID string, file_name string, contract_text string")
    got = {r["ID"]: r["status"] for r in write_documents(rows, root).collect()}
    assert got == {"1": "written", "2": "skipped", "3": "skipped"}
    assert not os.path.exists(os.path.join(os.path.dirname(root), "outside.pdf"))
