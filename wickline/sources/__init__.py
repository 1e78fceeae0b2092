"""Data sources and sinks: landed files, the store, the topic, HTTP and JDBC."""
