"""Named plans: the model graph over a folder of landed tables, the runnable
queries, and the ingestion and build jobs."""
