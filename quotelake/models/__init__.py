"""Models trained on the tick feed, each fitted on Spark across all assets at once."""
