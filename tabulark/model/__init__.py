"""Feature preparation, boosted-tree training, scoring and evaluation on Spark MLlib."""
