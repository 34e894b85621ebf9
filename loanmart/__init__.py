"""loanmart: recorded-mortgage analytics on Apache Spark.

The package turns five raw deed-and-mortgage tables (mortgages, addresses,
lenders, signers, persons) into staged views, enriched loans, three
dimensions and a month-partitioned lending-activity fact, checks them with a
reusable data-quality suite, and answers market, lender, property and people
questions on top of them.  Every job is a plain DataFrame function, so Spark's
optimizer plans and distributes all of the work.
"""

__version__ = "0.1.0"
