"""SQL expression builders for the source CSV dialect, labels, periods, price series and rounding.

They take and return Spark SQL strings, so each expression reaches Spark in one call. Building it
from ``Column`` objects would cost a round trip per operator, adding seconds to each job.
"""
