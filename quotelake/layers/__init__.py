"""Pure DataFrame transformations for each layer: responses -> bronze -> silver -> gold."""
