"""Market analytics for all assets in the tick feed."""
