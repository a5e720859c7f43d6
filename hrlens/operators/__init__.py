"""Report, ranking, aggregate, chart, metric and cleaning operators over DataFrames."""
