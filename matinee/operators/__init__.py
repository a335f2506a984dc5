"""DataFrame transformations and model-fitting functions used to build the jobs."""
