"""Plans: the warehouse and the batch jobs that load it."""
