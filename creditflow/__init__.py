"""creditflow: credit decisions on Spark tables and streams.

Loan applications arrive as ';'-separated files or as JSON messages on a
topic. They are decoded, scored with a configurable decision tree written as
native Spark expressions, stored in Parquet, CSV or SQL tables, queried for
history and counts, and turned into one contract document per approved
borrower. Every job is a DataFrame plan, so the same code runs in batch and in
Structured Streaming.
"""

from creditflow.policy import DEFAULT_POLICY, ContractTemplate, CreditPolicy

__all__ = ["CreditPolicy", "ContractTemplate", "DEFAULT_POLICY"]


def _ship_functions_by_value() -> None:
    """Python functions of this package run inside Spark tasks (Unicode
    normalisation, user scorers, document rendering). Pickling them by value
    lets workers run them without the package installed on every node."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
