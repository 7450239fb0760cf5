"""Where change records come from: a stored log read as a batch or a file stream, or a Kafka topic."""
