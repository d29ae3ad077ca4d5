"""qrmart: a PySpark star-schema builder and analytics library for QR-payment exports.

Raw export lines (every cell as text) are typed into bronze rows, numbered
dimensions (customers, terminals, merchants, master merchants, issuers and
category codes) are derived from them, and a silver fact with five foreign
keys is published as a gold fact partitioned by year and month.  Data-quality
reports, BI extracts, KPI tables, streaming jobs and approximate summaries sit
on top of that model.  Everything is written as DataFrame -> DataFrame steps so
that Catalyst plans each job as a whole.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
