"""Jobs that write: SQL backfill and appends, table repair, compaction,
contract documents, the application-file replay, and the learned tree.

Each returns what it wrote, read back, so a run can be checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.encodings import decision_comma
from creditflow.functions.json_codec import APPLICATION_FIELDS, with_decoded_application
from creditflow.operators import applications as apps
from creditflow.operators import history as hist
from creditflow.operators import model as tree_model
from creditflow.operators.compaction import compact_table
from creditflow.operators.decision import custom_scorer as _custom_scorer
from creditflow.operators.decision import decision_array, score, tree_row_function
from creditflow.operators.messages import distinct_records, message_rejects, scored_records
from creditflow.operators.recovery import missing_decisions, recovered
from creditflow.plans import files as file_plans
from creditflow.plans import stored, topic as topic_plans
from creditflow.session import checkpoint_root, new_job_dir
from creditflow.sinks import fs, jdbc
from creditflow.sinks.documents import letterhead, printed_signature, write_documents, write_pages
from creditflow.sinks.files import read_batches, write_batch
from creditflow.sources.tables import MESSAGE_TABLE, read_table, scan_parquet_dir, stream_table
from creditflow.streaming.scoring import parquet_sink, start

TOPIC = "credit-applications"
FILE_DECISION_SCHEMA = ("source_file string, line_no bigint, ID string, Outstanding_Debt float, Credit_Mix string, "
                        "Num_Credit_Card int, Interest_Rate int, Decision array<string>")


def _db(job_dir: str) -> str:
    return jdbc.embedded_url(job_dir.rsplit("/", 1)[1].replace("-", "_"))


# --- SQL tables -----------------------------------------------------------

def _append_backfill(rows: DataFrame, url: str, table: str, num_partitions: int | None = None) -> None:
    jdbc.append_rows(jdbc.storable(rows, "Outstanding_Debt"), url, table, num_partitions=num_partitions)


def backfill_folder_to_sql(spark: SparkSession, folder: str, url: str, table: str = "Decision",
                           num_partitions: int | None = None) -> None:
    """Append every row of a Parquet decision folder (its ``*.parquet``
    files, not recursive) to a SQL table with the decision as 'class,
    second'. A plain append: rerunning appends everything again."""
    from creditflow.functions.encodings import decision_comma_space
    rows = scan_parquet_dir(spark, folder)
    out = rows.select(*hist.LOG_COLUMNS[:-1], decision_comma_space(F.col("Decision")).alias("Decision"))
    _append_backfill(out, url, table, num_partitions)


def backfill_parquet_to_sql(spark: SparkSession, data_dir: str, url: str | None = None,
                            table: str = "Decision") -> DataFrame:
    """Copy the Parquet decision log into the SQL table ``Decision``."""
    url = url or _db(new_job_dir(spark, "backfill"))
    _append_backfill(stored.backfill_rows(spark, data_dir), url, table)
    t = jdbc.scan_jdbc(spark, url, table)
    return t.select(F.col("proc_time").cast("timestamp"), "ID",
                    jdbc.restored("Outstanding_Debt", "float"), "Credit_Mix",
                    F.col("Num_Credit_Card").cast("int"), F.col("Interest_Rate").cast("int"), "Decision")


def _entries_to_sql(spark: SparkSession, data_dir: str, url: str, table: str) -> None:
    jdbc.append_rows(jdbc.storable(read_table(spark, data_dir, "decision_entries"), "Outstanding_Debt"), url, table)


def _entries_readback(spark: SparkSession, url: str, table: str) -> DataFrame:
    t = jdbc.scan_in_ranges(spark, url, table, "entry_id")
    return t.select(F.col("entry_id").cast("long"), F.col("proc_time").cast("timestamp"), "ID",
                    jdbc.restored("Outstanding_Debt", "double"), "Credit_Mix",
                    F.col("Num_Credit_Card").cast("int"), F.col("Interest_Rate").cast("double"),
                    "Decision")


def append_decision_rows(spark: SparkSession, data_dir: str, url: str | None = None,
                         table: str = "decision_entries") -> DataFrame:
    """Append the Parquet log's rows to the SQL decision table by column
    name, each with a new ``entry_id`` above the table's largest."""
    url = url or _db(new_job_dir(spark, "append"))
    _entries_to_sql(spark, data_dir, url, table)
    # The database finds its largest id; one row comes back.
    entry_id = jdbc.quote(spark, url, "entry_id")
    top = jdbc.scan_jdbc(spark, url, f"(SELECT MAX({entry_id}) AS top FROM {table}) t").first()[0]
    log = read_table(spark, data_dir, "decision_log")
    given = log.select(
        (F.lit(int(top or 0) + 1) + F.monotonically_increasing_id()).alias("entry_id"),
        "proc_time", "ID", F.col("Outstanding_Debt").cast("double").alias("Outstanding_Debt"),
        "Credit_Mix", "Num_Credit_Card", F.col("Interest_Rate").cast("double").alias("Interest_Rate"),
        decision_comma(F.col("Decision")).alias("Decision"))
    jdbc.append_rows(jdbc.storable(given, "Outstanding_Debt"), url, table)
    return _entries_readback(spark, url, table)


def repair_decision_table(spark: SparkSession, url: str, table: str) -> int:
    """Delete rows stored twice by retried appends, keeping the smallest
    ``entry_id`` of each group of copies; returns the rows deleted."""
    entries = jdbc.scan_in_ranges(spark, url, table, "entry_id")
    return jdbc.delete_by_ids(hist.duplicate_entry_ids(entries), url, table, "entry_id")


def decision_table_duplicates(spark: SparkSession, data_dir: str, repair: bool = False,
                              url: str | None = None, table: str = "decision_entries") -> DataFrame:
    """Groups of copies in the SQL decision table; with ``repair`` the
    copies are also deleted from the table at ``url``."""
    report = stored.decision_table_duplicates(spark, data_dir)
    if repair:
        repair_decision_table(spark, url, table)
    return report


# --- Parquet folders ------------------------------------------------------

def compact_decision_log(spark: SparkSession, data_dir: str, small_files: int = 32,
                         job_dir: str | None = None) -> DataFrame:
    """Copy the decision log into a table of many small files, compact it, and read
    the table back."""
    job_dir = job_dir or new_job_dir(spark, "compact")
    folder = f"{job_dir}/decision_log"
    log = read_table(spark, data_dir, "decision_log").select(*hist.LOG_COLUMNS)
    table = job_dir.rsplit("/", 1)[1].replace("-", "_")
    log.repartition(small_files).write.option("path", folder).saveAsTable(table)
    compact_table(spark, table)
    return spark.table(table).select(*hist.LOG_COLUMNS)


# --- application files ---------------------------------------------------

def replay_application_files(spark: SparkSession, data_dir: str, job_dir: str | None = None,
                             servers: str | None = None, topic: str = TOPIC,
                             raw_folder: str | None = None) -> DataFrame:
    """Stream the application file lines as they arrive: publish one keyed
    JSON message per valid data line and quarantine the rest. Messages go to
    Kafka when ``servers`` is given, and always to ``<job_dir>/published``,
    which ``score_replayed_files`` reads as a stream. The lines come from the
    line table, or from raw ``*.csv`` files dropped into ``raw_folder``.
    Returns the published rows."""
    from creditflow.sources.applications import number_lines, stream_text_lines
    job_dir = job_dir or new_job_dir(spark, "replay")
    lines = (stream_text_lines(spark, raw_folder) if raw_folder
             else stream_table(spark, data_dir, file_plans.LINES_TABLE))

    def handle(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch) if raw_folder else batch
        typed = apps.typed_lines(numbered).persist()
        published = apps.publishable(typed)
        write_batch(apps.line_rejects(typed), f"{job_dir}/rejects", batch_id)
        if servers:
            from creditflow.sources.kafka import publish
            # A batch repeated after a failure carries the same ids, which readers drop.
            publish(published.withColumn("message_id", F.concat_ws(":", "source_file", "line_no")), servers, topic,
                    message_id="message_id")
        write_batch(published, f"{job_dir}/published", batch_id)
        typed.unpersist()

    start(lines, handle, f"{job_dir}/checkpoint").awaitTermination()
    return read_batches(spark, f"{job_dir}/published")


def score_application_files(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Score valid application lines in batch into Parquet, with the
    rejected lines in a quarantine folder."""
    job_dir = job_dir or new_job_dir(spark, "score-files")
    file_plans.application_line_rejects(spark, data_dir).write.parquet(f"{job_dir}/rejects")
    file_plans.score_application_files(spark, data_dir).write.parquet(f"{job_dir}/decisions")
    return spark.read.parquet(f"{job_dir}/decisions")


# --- contracts -------------------------------------------------------------

def write_contract_documents(spark: SparkSession, data_dir: str, job_dir: str | None = None,
                             renderer=None, logo: bytes | None = None,
                             signature: bytes | None = None) -> DataFrame:
    """Render and write one document per contract row, as an HTML page with logo and
    signature unless another renderer is passed; without images of the lender's own,
    plain ones are drawn. ``job_dir`` may be on any file system. Returns the manifest."""
    job_dir = job_dir or new_job_dir(spark, "documents")
    rows = stored.contract_rows(spark, data_dir)
    if renderer is None:
        manifest = write_pages(rows, job_dir, logo, signature)
    else:
        manifest = write_documents(rows, job_dir, renderer, logo or letterhead(), signature or printed_signature())
    manifest.write.parquet(f"{job_dir}/manifest")
    return spark.read.parquet(f"{job_dir}/manifest")


def reissue_contracts_from_table(spark: SparkSession, data_dir: str,
                                 job_dir: str | None = None) -> DataFrame:
    """Re-issue contracts from the SQL decision table: documents for
    borrowers with a name line, rejects for the others."""
    job_dir = job_dir or new_job_dir(spark, "reissue")
    checkpoint_root(spark)
    rows = stored.reissue_contract_rows(spark, data_dir).checkpoint()
    write_pages(rows, f"{job_dir}/documents").write.parquet(f"{job_dir}/manifest")
    stored.reissue_contract_rejects(spark, data_dir).write.parquet(f"{job_dir}/rejects")
    return rows


# --- scorers ---------------------------------------------------------------

def custom_scorer(spark: SparkSession, data_dir: str, fn=None, job_dir: str | None = None) -> DataFrame:
    """Score with a user row function; rows on which it fails are written
    to a rejects folder with their coordinates and error."""
    job_dir = job_dir or new_job_dir(spark, "custom-scorer")
    rows = distinct_records(read_table(spark, data_dir, MESSAGE_TABLE))
    out = _custom_scorer(rows, fn or tree_row_function()).select(
        "partition", "offset", "Decision", "error")
    out.write.parquet(f"{job_dir}/scored")
    done = spark.read.parquet(f"{job_dir}/scored")
    done.where(F.col("error").isNotNull()).select("partition", "offset", "error") \
        .write.parquet(f"{job_dir}/rejects")
    return done.where(F.col("error").isNull()).select("partition", "offset", "Decision")


def train_credit_tree(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit a depth-5 tree on the stored decisions, save it, and predict the
    training rows."""
    model_dir = model_dir or f"{new_job_dir(spark, 'tree')}/model"
    rows = tree_model.training_rows(read_table(spark, data_dir, "decision_log"))
    cached = rows.persist()
    tree_model.mix_shares(cached).write.mode("overwrite").parquet(f"{model_dir}/mixes")
    mixes = spark.read.parquet(f"{model_dir}/mixes")
    model = tree_model.fit_tree(cached, mixes)
    cached.unpersist()
    model.write().overwrite().save(f"{model_dir}/tree")
    out = tree_model.predict(model, mixes, rows).select("proc_time", "ID", "log_file", "stored_class",
                                                 "predicted_class")
    return out


def score_with_trained_tree(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score topic records with the learned tree beside the fixed tree."""
    from pyspark.ml import PipelineModel
    if model_dir is None:
        model_dir = f"{new_job_dir(spark, 'tree')}/model"
        train_credit_tree(spark, data_dir, model_dir)
    model = PipelineModel.load(f"{model_dir}/tree")
    recs = scored_records(read_table(spark, data_dir, MESSAGE_TABLE))
    usable = recs.where(F.col("Outstanding_Debt").isNotNull() & ~F.isnan("Outstanding_Debt")
                        & F.col("Credit_Mix").isNotNull() & F.col("Num_Credit_Card").isNotNull()
                        & F.col("Interest_Rate").isNotNull())
    return tree_model.predict(model, spark.read.parquet(f"{model_dir}/mixes"), usable).select(
        "partition", "offset", "predicted_class", F.col("credit_class").alias("fixed_class"))


def score_replayed_files(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """The whole pipeline without a broker: replay the application files, then
    score the published messages as a stream. Returns the decisions with the
    file and line that each came from."""
    job_dir = job_dir or new_job_dir(spark, "replay-and-score")
    replay_application_files(spark, data_dir, job_dir=f"{job_dir}/replay")
    messages = (spark.readStream.schema("source_file string, line_no bigint, value string, batch_id bigint")
                .parquet(f"{job_dir}/replay/published"))
    decoded = with_decoded_application(messages, into="_p").select("source_file", "line_no", "_p.*")
    decisions = score(decoded).where("leaf is not null").select(
        "source_file", "line_no", *APPLICATION_FIELDS, decision_array().alias("Decision"))
    start(decisions, parquet_sink(f"{job_dir}/decisions"), f"{job_dir}/checkpoint").awaitTermination()
    return read_batches(spark, f"{job_dir}/decisions", schema=FILE_DECISION_SCHEMA)


# --- after an outage ---------------------------------------------------------

def repair_decision_log(spark: SparkSession, data_dir: str, log_folder: str | None = None,
                        job_dir: str | None = None) -> DataFrame:
    """Append the scored applications that never reached the decision log, and return
    them. ``log_folder`` is repaired in place; without it a copy of the stored log is.
    What is stored is looked up anew in each run, so a repeated or broken-off run
    appends nothing twice."""
    job_dir = job_dir or new_job_dir(spark, "repair-log")
    folder = log_folder or f"{job_dir}/decision_log"
    if not fs.exists(spark, folder):
        read_table(spark, data_dir, "decision_log").select(*hist.LOG_COLUMNS).write.parquet(folder)
    found = f"{new_job_dir(spark, 'missing-decisions')}/found"
    missing_decisions(topic_plans.scored_decisions(spark, data_dir), spark.read.parquet(folder)).write.parquet(found)
    missing = spark.read.parquet(found)
    missing.select(*hist.LOG_COLUMNS).write.mode("append").parquet(folder)
    return missing


def reprocess_rejected_messages(spark: SparkSession, data_dir: str, decisions_folder: str | None = None,
                                job_dir: str | None = None) -> DataFrame:
    """Read the quarantined records again, more leniently. Decisions that can be made
    are added to ``decisions_folder`` (those already there are not added again), all
    other records stay in ``<job_dir>/rejects`` as they were. Returns the recovered decisions."""
    job_dir = job_dir or new_job_dir(spark, "reprocess")
    folder = decisions_folder or f"{job_dir}/decisions"
    run = new_job_dir(spark, "reprocessed")
    rejects = message_rejects(read_table(spark, data_dir, MESSAGE_TABLE)).withColumnRenamed("reason", "reason_given")
    recovered(rejects).write.parquet(f"{run}/read")
    read = spark.read.parquet(f"{run}/read")
    read.where("Decision is null").select("partition", "offset", "proc_time", "value", F.col("reason_given").alias("reason")).write.mode(
        "overwrite").parquet(f"{job_dir}/rejects")
    found = read.where("Decision is not null").select("partition", "offset", *hist.LOG_COLUMNS)
    new = found
    if fs.exists(spark, folder):
        new = found.join(spark.read.parquet(folder).select("partition", "offset"), ["partition", "offset"], "left_anti")
    new.write.mode("append").parquet(folder)
    return found
