"""Sources and sinks: landed tables, text files, Kafka topics."""
