"""Sources: stored tables, topic records (backlog, Kafka, log folders) and watched directories."""
