"""shopflow: order, product and customer-support analytics on Spark DataFrames.

The package cleans raw shop tables (orders, order items, products, customers,
support tickets and the classification attempt log), builds staging views,
intermediate models and fact/dimension marts, derives repeatable support
tickets from orders, classifies ticket text through a pluggable model backend
that logs every attempt, and offers streaming, profiling and reporting jobs.

Layout:
    functions/  column expressions (cleaning, fingerprint buckets, ticket fields)
    sources/    raw table schemas, readers, table and log sinks
    operators/  DataFrame -> DataFrame models and reports
    plans/      end-to-end jobs and runners that read a folder of raw tables
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
