"""Each borrower's latest decision, and the latest approval that decides the contract,
kept current by streaming aggregations.

Spark's state store holds one row per borrower. A micro-batch hands on the borrowers
it touched, and the sink appends those rows. Both aggregations only move forward, so
the current table is the same aggregation over all rows handed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.contracts import contract_rejects, contracts, latest_approval
from creditflow.operators.decision import filter_approved, score
from creditflow.operators.messages import flatten_messages
from creditflow.policy import DEFAULT_POLICY, CreditPolicy
from creditflow.sinks.documents import write_pages
from creditflow.sinks.files import write_batch

BORROWER_SCHEMA = ("ID string, proc_time timestamp, partition int, offset bigint, credit_class string, "
                   "Decision array<string>, applications bigint")
APPROVAL_SCHEMA = ("ID string, proc_time timestamp, partition int, offset bigint, credit_class string, "
                   "offered_rate double")


def current_borrowers(updates: DataFrame) -> DataFrame:
    """The borrower table: of the rows handed on for an ID, the one that counts most
    applications is the last."""
    values = [c for c in updates.columns if c != "ID"]
    return updates.groupBy("ID").agg(F.max_by(F.struct(*values), "applications").alias("w")).select("ID", "w.*")


def approvals(envelopes: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    """The latest approval of each borrower in a stream of messages. Copies of a record
    cannot change which one is the latest, so they are not looked for."""
    return latest_approval(filter_approved(score(flatten_messages(envelopes), policy)))


class ContractIssuer:
    """``foreachBatch`` sink for ``approvals``: writes the contract of each borrower
    handed on, replacing an earlier one, and sets aside those without a line in the name
    lookup. Every step can be repeated, so a replayed batch changes nothing."""

    def __init__(self, names: DataFrame, job_dir: str):
        self.names = names
        self.job_dir = job_dir

    def __call__(self, latest: DataFrame, batch_id: int) -> None:
        latest = latest.persist()
        try:
            write_batch(contract_rejects(latest, self.names), f"{self.job_dir}/unnamed", batch_id)
            write_batch(write_pages(contracts(latest, self.names), f"{self.job_dir}/documents"),
                        f"{self.job_dir}/manifest", batch_id)
            write_batch(latest, f"{self.job_dir}/approvals", batch_id)
        finally:
            latest.unpersist()
