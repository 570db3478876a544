"""Table, file and message sources and sinks."""
