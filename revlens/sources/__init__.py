"""Table readers, the CSV landing reader, the snapshot store and report sinks."""
