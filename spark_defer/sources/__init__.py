"""Sources and sinks: landed topics, Kafka frames, key:json lines, store dumps, folder sinks."""
