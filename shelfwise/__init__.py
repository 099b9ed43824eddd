"""shelfwise: retail inventory analytics on Spark.

Reports on where stock sits relative to demand across a network of stores and
warehouses, built as DataFrame plans over nine tables. Importing the package
registers every report in ``REPORTS``.
"""

from shelfwise.retail import REPORTS, Retail, report
from shelfwise import operators

__all__ = ["REPORTS", "Retail", "operators", "report"]
