"""Set similarity operators based on Jaccard distance."""
