"""Report operators. Importing this package registers every report."""

from shelfwise.operators import (approx, forecast,
                                 history, quality, sales,
                                 segmentation)

__all__ = ["approx", "forecast",
           "history", "quality", "sales", "segmentation",
           ]
