"""DataFrame -> DataFrame jobs: extraction, cleaning, de-duplication and coverage."""
