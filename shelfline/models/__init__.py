"""Models trained on historical data: seasonal indexes, a demand forecast, two risk scores and an order plan."""
