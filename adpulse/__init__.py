"""adpulse: daily advertising and payment KPIs as Spark DataFrame jobs.

Deliveries of ad and payment files are validated and loaded into partitioned raw
tables, rolled up into a day-by-campaign KPI mart, scored for data quality,
compared with earlier days, labelled from written summaries, and served to ad-hoc
SQL that is audited against a table policy. Every operator takes and returns
DataFrames and runs on the executors; nothing collects event rows to the driver.
"""

__all__ = ["session", "schemas"]
