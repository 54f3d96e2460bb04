"""refundline: Spark jobs for a drug-refund claims workflow.

The library turns inbound claim, price, bank and payment feeds into validated
tables, moves claims through a table-driven workflow (notice, payment request,
receipt) and publishes partner files, manifests and queue messages.  Every job
is a DataFrame plan: operators are functions from DataFrame to DataFrame or
from Column to Column, so Catalyst can push filters into the scans, prune
columns and pick join strategies.
"""

__all__ = ["RunContext"]

from refundline.context import RunContext
