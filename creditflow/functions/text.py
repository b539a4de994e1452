"""Text for contracts and reports: rates as text, safe file names, Unicode
normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from creditflow.policy import DEFAULT_TEMPLATE, ContractTemplate


def rate_text(rate: float) -> str:
    """Shortest decimal text that reads back as the same double ('0.07')."""
    return repr(float(rate))


def rate_percent(rate: Column) -> Column:
    """'5.0%' for 0.05: rate * 100 rounded to 6 places, written without an
    exponent and with at least one digit after the point."""
    digits = F.round(rate * 100, 6).cast("decimal(38,6)").cast("string")
    trimmed = F.regexp_replace(digits, r"0+$", "")
    return F.concat(F.regexp_replace(trimmed, r"\.$", ".0"), F.lit("%"))


def contract_file_name(id_: Column, template: ContractTemplate = DEFAULT_TEMPLATE) -> Column:
    """'<folder>/<ID>_umowa.pdf' with the ID form-encoded byte by byte
    (letters, digits, '.-*_' kept, space as '+', others as %XX), so an ID can
    neither leave the folder nor collide with another."""
    return F.concat(F.lit(template.folder + "/"), F.url_encode(id_), F.lit(template.file_suffix))


def _normalizer(form: str):
    def run(s: pd.Series) -> pd.Series:
        return s.map(lambda x: None if x is None else unicodedata.normalize(form, x))
    return run


normalize_nfkd = pandas_udf(_normalizer("NFKD"), StringType())
normalize_nfkd.__doc__ = "Unicode NFKD of a string column (NULL stays NULL)."
normalize_nfc = pandas_udf(_normalizer("NFC"), StringType())
normalize_nfc.__doc__ = "Unicode NFC of a string column (NULL stays NULL)."


def contract_text(nfkd_name: Column, rate: Column,
                  template: ContractTemplate = DEFAULT_TEMPLATE) -> Column:
    """The contract for one borrower, given the NFKD form of the name.

    The template itself is ASCII and the name sits between a space and a line
    feed, so normalising only the name normalises the whole text. A NULL name
    is written as empty; the rate as in ``rate_percent``.
    """
    before = "\n".join(template.lines_before_name())
    between = "\n".join(template.lines_between())
    after = "\n".join(template.lines_after_rate())
    return F.concat(F.lit(before), F.coalesce(nfkd_name, F.lit("")), F.lit("\n" + between),
                    rate_percent(rate), F.lit("\n" + after))
