"""Load plans: the star model, the batch and incremental warehouse loads, and jobs."""
