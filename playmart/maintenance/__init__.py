"""Table maintenance: user data erasure and small-file compaction."""
