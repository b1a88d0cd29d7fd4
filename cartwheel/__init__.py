"""cartwheel: order-analytics loads and reports written as Spark DataFrame jobs.

Raw inputs are an order database extract (headers and lines), recorded
catalogue API responses and daily customer-feedback CSV objects.  The
library validates, cleans, de-duplicates and reconciles them, stages them
into date-partitioned tables that are safe to reload, keeps per-table load
watermarks, and joins the current version of every record into an order
fact table.  Every step is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function so that Catalyst sees one declarative plan.
"""

__version__ = "0.1.0"
