"""Business keys shared by the jobs.

* An online order is identified by its ``group_order_nbr``; a store visit by
  ``visit_nbr``, which is unique only together with ``visit_date``.  Where the
  order number is missing the visit number stands in, so the order key is
  always used together with the date (and the channel when channels mix).
* A customer is the online account ``ugc_id``, or the store customer
  ``individual_id`` where there is no online account.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ONLINE_CHANNELS = ("DOTCOM", "OG")
CHANNELS = ("DOTCOM", "OG", "STORE")


def order_key() -> Column:
    """Order number, with the visit number standing in where it is null."""
    return F.coalesce(F.col("group_order_nbr"), F.col("visit_nbr"))


def cust_id() -> Column:
    """One customer id across channels: online account, else store customer."""
    return F.coalesce(F.col("ugc_id"), F.col("individual_id"))
