"""Ready-to-render datasets for the market dashboard, computed with Spark."""
