"""Table maintenance: compaction, retention, export and schema evolution."""
