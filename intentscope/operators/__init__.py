"""DataFrame transformations for each pipeline stage, from examples to scores."""
