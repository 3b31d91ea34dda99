"""Ready-made jobs over a dataset folder."""
