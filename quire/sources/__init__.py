"""Sources and sinks: corpora, index text, and whole-table publishing."""
