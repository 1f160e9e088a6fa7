"""DataFrame -> DataFrame operators that make up the landing, cleaning and enrichment jobs."""
