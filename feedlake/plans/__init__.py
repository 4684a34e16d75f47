"""Table-level jobs and the batch ingests that append to stored tables."""
