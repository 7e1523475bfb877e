"""DataFrame-to-DataFrame operators; every one is lazy and runs inside Spark."""
