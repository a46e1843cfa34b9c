"""tessera: dimensional modelling and credit-risk analytics for card-market reports on Spark.

The flat regulatory report of credit and debit cards becomes a star schema with
deterministic surrogate keys, exact decimal amounts and a date dimension; the
model is audited for lost rows, orphan keys and broken constraints; and the
portfolio, impairment, risk index, market concentration and institution
rankings are computed at any grain.  Later CSV extracts of the report are
validated, quarantined and merged, in batch or as a restartable stream.

Everything is expressed with DataFrame operations so that Catalyst plans it
and Spark partitions it.
"""

__version__ = "0.1.0"
