"""A copy of the warehouse for outsiders: buyers can be followed, not recognised."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import warehouse as W


def pseudonymise(dw: DataFrame, secret: bytes) -> DataFrame:
    """Replace each buyer's key and name by `buyer`, a keyed hash (HMAC-SHA-256) of the key.

    The hash runs in a Python function because a secret in a SQL expression would
    show in query plans and event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")

    def keyed(names: pd.Series) -> pd.Series:
        return pd.Series([hmac.new(secret, b"" if n is None else b"=" + n.encode(), hashlib.sha256).hexdigest() for n in names])

    buyer = F.pandas_udf(keyed, "string")("standard_name")
    return dw.withColumn("buyer", buyer).select(
        "sales_channel", "buyer", *[c for c in W.WAREHOUSE_COLUMNS if c not in ("sales_channel", "standard_name", "customer")])
