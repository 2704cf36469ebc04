"""DataFrame -> DataFrame operators: records, batches, words, profiles, cells, consumers."""
