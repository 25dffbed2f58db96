"""ledgerflow: billing, accounting and retail analytics as Spark DataFrame jobs.

The package keeps replicated billing tables current (incremental loads,
upserts, delete detection, change history), turns invoices, bills and wallet
ledgers into usage, growth, revenue and payment-request reports, produces
monthly balance statements and reconciles them, and builds a retail star
schema with roll-ups.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans and
optimises the whole chain.
"""

__version__ = "0.1.0"
