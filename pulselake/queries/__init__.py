"""Every table, report and job as a function of `(spark, source)`.

The source is a folder of exported raw feeds, or the Bronze tables of a lakehouse. It is read-only:
queries write to a scratch lakehouse that lasts only as long as the application. This makes them suitable
for reporting, ad hoc analysis and dry-running a job before it runs against production tables.
"""
