"""Output sinks: directories, JDBC tables, Kafka topics and any other Spark connector."""
